-- needs: export_once
-- Lines and distinct documents per accounting period and document type text.
SELECT okres_ks AS accounting_period, typ_dok AS document_type, count(*) AS line_count,
       count(DISTINCT nr_dok) AS document_count
FROM export_once GROUP BY okres_ks, typ_dok
