-- Registrations against targets per province, district and sub-district (as_of 2020-07-15,
-- periods 2014-09-01 to 2020-06-30), with the grand total over depth-2 units.
WITH RECURSIVE u AS (SELECT org_unit_id, parent_id, name, is_unallocated FROM org_units),
walk(org_unit_id, path) AS (
  SELECT org_unit_id, [org_unit_id] FROM u WHERE parent_id IS NULL
  UNION ALL
  SELECT u.org_unit_id, list_append(w.path, u.org_unit_id)
  FROM u JOIN walk w ON u.parent_id = w.org_unit_id
  WHERE NOT list_contains(w.path, u.org_unit_id)
),
tree AS (SELECT w.org_unit_id, len(w.path) AS depth, w.path, u.parent_id, u.name, u.is_unallocated
         FROM walk w JOIN u USING (org_unit_id)),
anc AS (SELECT org_unit_id, UNNEST(path) AS ancestor_id FROM tree),
facts AS (SELECT metric, org_unit_id, TRY_CAST(trim(value) AS DECIMAL(38,6)) AS num FROM metric_values
  WHERE metric IN ('registrations', 'nurse_registrations_provincial', 'nurse_registrations_facility', 'prior_year_first_visits', 'target_prior_year_first_visits') AND period_start >= DATE '2014-09-01' AND period_start < DATE '2020-07-01' AND TRY_CAST(trim(value) AS DECIMAL(38,6)) IS NOT NULL),
sums AS (SELECT a.ancestor_id AS org_unit_id, SUM(CASE WHEN f.metric = 'registrations' THEN f.num END) AS registrations, COUNT(CASE WHEN f.metric = 'registrations' THEN 1 END) AS registrations_rows, SUM(CASE WHEN f.metric = 'nurse_registrations_provincial' THEN f.num END) AS nurse_provincial, COUNT(CASE WHEN f.metric = 'nurse_registrations_provincial' THEN 1 END) AS nurse_provincial_rows, SUM(CASE WHEN f.metric = 'nurse_registrations_facility' THEN f.num END) AS nurse_facility, COUNT(CASE WHEN f.metric = 'nurse_registrations_facility' THEN 1 END) AS nurse_facility_rows, SUM(CASE WHEN f.metric = 'prior_year_first_visits' THEN f.num END) AS prior_year_visits, COUNT(CASE WHEN f.metric = 'prior_year_first_visits' THEN 1 END) AS prior_year_visits_rows, SUM(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN f.num END) AS target, COUNT(CASE WHEN f.metric = 'target_prior_year_first_visits' THEN 1 END) AS target_rows
  FROM facts f JOIN anc a ON a.org_unit_id = f.org_unit_id GROUP BY a.ancestor_id),
rows AS (
  SELECT t.org_unit_id, t.depth, t.is_unallocated,
         COALESCE(s.registrations, 0) AS registrations, COALESCE(s.nurse_provincial, 0) AS nurse_provincial,
         COALESCE(s.nurse_facility, 0) AS nurse_facility, COALESCE(s.prior_year_visits, 0) AS prior_year_visits,
         COALESCE(s.target, 0) AS target
  FROM tree t LEFT JOIN sums s USING (org_unit_id) WHERE t.depth BETWEEN 2 AND 4
),
total AS (
  SELECT NULL::BIGINT AS org_unit_id, NULL::INT AS depth,
         COALESCE(SUM(registrations), 0) AS registrations,
         COALESCE(SUM(CASE WHEN NOT is_unallocated THEN nurse_provincial END), 0) AS nurse_provincial,
         COALESCE(SUM(CASE WHEN NOT is_unallocated THEN nurse_facility END), 0) AS nurse_facility,
         COALESCE(SUM(CASE WHEN NOT is_unallocated THEN prior_year_visits END), 0) AS prior_year_visits,
         COALESCE(SUM(CASE WHEN NOT is_unallocated THEN target END), 0) AS target
  FROM rows WHERE depth = 2
),
body AS (
  SELECT org_unit_id, depth::INT AS depth, registrations, nurse_provincial, nurse_facility, prior_year_visits, target FROM rows
  UNION ALL SELECT * FROM total
)
SELECT org_unit_id, depth, registrations::DOUBLE AS registrations, nurse_provincial::DOUBLE AS nurse_provincial,
       nurse_facility::DOUBLE AS nurse_facility, prior_year_visits::DOUBLE AS prior_year_visits, target::DOUBLE AS target,
       ROUND(100.0 * CAST(registrations AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 1) AS achievement,
       (registrations = 0 AND prior_year_visits = 0) AS empty
FROM body
