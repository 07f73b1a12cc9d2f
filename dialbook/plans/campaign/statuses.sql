-- The outcome tree with one row per status, and the tests on its texts.
SELECT status, disposition, contact_type, strip_accents(upper(disposition)) AS folded,
       strip_accents(upper(contact_type)) = 'CONTACTOS EFECTIVOS' AS is_effective,
       starts_with(upper(disposition), 'VENTA') AS is_sale,
       starts_with(upper(disposition), 'AGENDA') AS is_callback,
       contains(folded, 'CLIENTE PIDE NO VOLVER A LLAMAR') AS is_opt_out
FROM (SELECT status, max(disposition) AS disposition, max(contact_type) AS contact_type
      FROM dispositions WHERE status IS NOT NULL GROUP BY status)
