-- One named cell per grid, row and header position.
WITH r AS (SELECT grid_id, report, headers, UNNEST(rows) AS cells, generate_subscripts(rows, 1) AS row_no FROM exported_grids),
c AS (SELECT grid_id, report, headers, row_no, UNNEST(cells) AS value, generate_subscripts(cells, 1) AS pos FROM r)
SELECT grid_id, report, row_no::INT AS row_no, headers[pos].name AS "column", value FROM c WHERE pos <= len(headers)
