-- The values in the dashboard document, each under its path.
-- uses: campaign_kpis, attributed_sales_by_plan, scorecard_rows
WITH fields (path, metric_ids) AS (VALUES
    ('baseEntregada', [1]), ('baseGestionada', [2]), ('baseContactada', [3]),
    ('contactosEfectivos', [4]), ('contactosNoEfectivos', [5]), ('noContactos', [6]),
    ('ventasHogares5116', [7]), ('ventasServicios5116', [8]),
    ('ventasHogares5143', [9]), ('ventasServicios5143', [10]),
    ('ventasHogaresOtrasPtar', [11]), ('ventasServiciosOtrasPtar', [12]),
    ('totalHogares', [13]), ('totalHogaresSoloArroba', [7, 9, 11]), ('totalServicios', [8, 10, 12]),
    ('venta', [13]), ('noVenta', [14]),
    ('noVentaDesglose/No atractiva la oferta', [15]), ('noVentaDesglose/Precio', [16]),
    ('noVentaDesglose/Internet', [17]), ('noVentaDesglose/TV', [18]),
    ('noVentaDesglose/Mala experiencia', [19]), ('noVentaDesglose/Pide no volver a llamar', [21]),
    ('noVentaDesglose/Perm. con otro operador', [23]), ('noVentaDesglose/No Apto Cartera', [24]),
    ('noVentaDesglose/Cliente Mintic', [27]), ('noVentaDesglose/Cliente Corporativo', [28]),
    ('noVentaDesglose/Mejores Promociones', [29])
), items AS (
    SELECT 'origenVentas/' || row_number() OVER (ORDER BY in_base DESC, plan NULLS FIRST) AS item,
           to_json(p) AS body
    FROM attributed_sales_by_plan p
    UNION ALL
    SELECT 'detalleTipificacion/' || place, to_json(s) FROM scorecard_rows s
)
SELECT 'fechaActualizacion' AS path, '21/08/2026 06:30:00 PM' AS text_value, NULL::DOUBLE AS number_value
UNION ALL
SELECT path, NULL, sum(value) FROM fields JOIN campaign_kpis ON list_contains(metric_ids, metric_id) GROUP BY path
UNION ALL
SELECT item || '/' || name, if(json_type(body, name) = 'VARCHAR', body ->> name, NULL),
       if(json_type(body, name) = 'VARCHAR', NULL, body ->> name)::DOUBLE
FROM (SELECT *, unnest(json_keys(body)) AS name FROM items)
WHERE name <> 'place'
