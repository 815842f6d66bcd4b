-- The position id of each observation.
SELECT obs_id, hex || '_' || ts AS id FROM observations WHERE hex IS NOT NULL AND ts IS NOT NULL
