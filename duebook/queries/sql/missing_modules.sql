WITH in_use AS (
    SELECT db_id, side, doc ->> 'name' AS module
    FROM @records
    WHERE table_name = 'ir_module_module' AND module IS NOT NULL
      AND (doc ->> 'state') IN ('installed', 'to install', 'to upgrade')
)
SELECT db_id, module FROM in_use WHERE side = 'old'
EXCEPT
SELECT db_id, module FROM in_use WHERE side = 'new'
