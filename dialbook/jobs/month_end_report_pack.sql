-- uses: campaign_kpis, attributed_sales_by_plan, disposition_scorecard, worked_lead_export
-- uses: long_effective_contacts, sales_origin, period_scorecard
SELECT metric_id AS line_no, [
    'Base Entregada', 'Base Gestionada', 'Base Contactada', 'Contactos Efectivos',
    'Contactos No Efectivos', 'No Contactos', 'Ventas Hogares @ 5116',
    'Ventas Servicios @ 5116', 'Ventas Hogares @ 5143', 'Ventas Servicios @ 5143',
    'Ventas Hogares @ Otras Ptar', 'Ventas Servicios @ Otras Ptar', 'Venta', 'No Venta',
    'No_Le_Parece_Atractiva_La_Oferta', 'Precio', 'Internet', 'Tv',
    'Mala Experiencia Con Procesos', 'Voz', 'Cliente Pide No Volver A Llamar',
    'Ya Tiene Servicio En Misma Direccion A Nombre De Otra Persona',
    'Permanencia Activa Con Otro Operador', 'No Apto Cartera', 'Sin Cobertura', 'No Acepta DTH',
    'Cliente Mintic', 'Cliente Corporativo', 'Mejores_Promociones',
    'Cliente Desconfia De Tramites Telefonicos', 'Cliente Cancelo Antes De 90 Dias'
][metric_id] AS label, value FROM campaign_kpis
UNION ALL SELECT 32, 'campaign_kpis', count(*) FROM campaign_kpis
UNION ALL SELECT 33, 'attributed_sales_by_plan', count(*) FROM attributed_sales_by_plan
UNION ALL SELECT 34, 'disposition_scorecard', count(*) FROM disposition_scorecard
UNION ALL SELECT 35, 'worked_lead_export', count(*) FROM worked_lead_export
UNION ALL SELECT 36, 'long_effective_contacts', count(*) FROM long_effective_contacts
UNION ALL SELECT 37, 'sales_origin', count(*) FROM sales_origin
UNION ALL SELECT 38, 'period_scorecard', count(*) FROM period_scorecard
ORDER BY line_no
