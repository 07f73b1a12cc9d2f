-- uses: lead_facts, recent_assignments
SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, disposition)::INT AS place,
       disposition, count(*) AS phones, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM lead_facts JOIN recent_assignments USING (phone)
WHERE effective = 1 AND contains(strip_accents(upper(disposition)), 'NO VENTA')
GROUP BY city, disposition
QUALIFY place <= 3
