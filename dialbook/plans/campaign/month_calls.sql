-- The classified calls of the campaign's list.
SELECT * FROM calls WHERE period = '202607' AND campaign = 'HOME'
