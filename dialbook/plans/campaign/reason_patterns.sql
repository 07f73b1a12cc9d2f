-- The wording behind each reason for not buying, as a regular expression over folded text.
SELECT metric_id, metric,
       replace(pattern, 'OFFER', 'NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA') AS pattern
FROM (VALUES
    (14, 'no_sale', 'NO VENTA'),
    (15, 'offer_unattractive', 'OFFER'),
    (16, 'offer_price', 'OFFER-PRECIO'),
    (17, 'offer_internet', 'OFFER-(INTERNET|PRODUCTO)'),
    (18, 'offer_tv', 'OFFER-TV'),
    (19, 'bad_experience', 'MALA EXPERIENCIA'),
    (20, 'offer_voice', 'OFFER-VOZ'),
    (21, 'do_not_call', 'CLIENTE PIDE NO VOLVER A LLAMAR'),
    (22, 'already_served', 'YA TIENE SERVICIO'),
    (23, 'locked_in_elsewhere', 'PERMANENCIA ACTIVA'),
    (24, 'credit_ineligible', 'CARTERA'),
    (25, 'no_coverage', 'SIN COBERTURA'),
    (26, 'rejects_satellite', 'DTH'),
    (27, 'mintic_customer', '(?s)MINTIC.*NO VENTA|NO VENTA.*MINTIC'),
    (28, 'corporate_customer', 'CORPORATIVO'),
    (29, 'better_promotions', 'MEJORES PROMOCIONES'),
    (30, 'distrusts_phone_sales', 'DESCONFIA'),
    (31, 'cancelled_within_90_days', '90 DIAS')
) AS rules (metric_id, metric, pattern)
