-- Highest probed site code read as a number.
SELECT max(TRY_CAST(unidade AS BIGINT)) AS max_unidade FROM site_probes
