-- The campaign's lead rows with a valid phone, repeats included.
SELECT * FROM leads WHERE period = '202607' AND campaign = 'XSELL' AND strlen(phone) = 10
