-- Held unless the joined tax ids are longer than 34 bytes.
SELECT numero, NOT coalesce(strlen(cpfs_cnpjs) > 34, false) AS held FROM manifest_staging
