"""Common table expressions (CTEs) shared by the SQL statements of multiple queries."""

GRAIN_COLUMNS = "device_type, city, province, quarter, platform"
ID_COLUMNS = "time_id, location_id, platform_id, device_id"
IDS_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in ID_COLUMNS.split(", "))
GRAIN_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in GRAIN_COLUMNS.split(", ")
)
COUNTS = "count(*) FILTER (success = 1) AS successes, count(*) FILTER (success = 0) AS failures"
SUMS = "sum(successes)::BIGINT AS successes, sum(failures)::BIGINT AS failures"


def parsed_log_sql(log_table: str) -> str:
    """Build the CTEs that parse and validate ``log_table``.

    ``parsed`` adds the derived columns, ``grouped`` keeps rows with a valid grain key, and
    ``accepted`` keeps rows from files that pass validation.
    """
    return f"""
split AS (
    SELECT *, string_split(locality, ', ') AS pieces,
        CASE WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              AND NOT starts_with(event_date, '0000')
             THEN try_strptime(event_date, '%Y-%m-%d')::DATE END AS event_day
    FROM {log_table}
), parsed AS (
    SELECT *, pieces[1] AS city, pieces[2] AS province,
        day(event_day)::INT AS day, month(event_day)::INT AS month,
        year(event_day)::INT AS year, quarter(event_day)::INT AS quarter,
        event_day IS NULL AS bad_date,
        coalesce(len(pieces) > 2, false) AS bad_locality,
        greatest(0, length(pieces[1]), length(pieces[2]), length(platform), length(device_type),
                 length(os)) > 255 AS long_text
    FROM split
), grouped AS (
    SELECT * FROM parsed WHERE NOT bad_locality AND {GRAIN_NOT_NULL}
), accepted AS (
    SELECT * FROM parsed
    WHERE file_id NOT IN (SELECT file_id FROM parsed WHERE bad_date OR bad_locality OR long_text)
)"""


LOG = parsed_log_sql("connection_log")

BATCH = f"batch AS (SELECT {GRAIN_COLUMNS}, {COUNTS} FROM grouped GROUP BY ALL HAVING successes > 0)"

# Look up the minimum matching surrogate key in each dimension. The outer row must be aliased as g.
STORED_IDS = """
    (SELECT min(time_id) FROM dim_time d WHERE d.quarter = g.quarter) AS time_id,
    (SELECT min(location_id) FROM dim_location d
     WHERE d.city = g.city AND d.province = g.province) AS location_id,
    (SELECT min(platform_id) FROM dim_platform d WHERE d.platform = g.platform) AS platform_id,
    (SELECT min(device_id) FROM dim_device d WHERE d.device_type = g.device_type) AS device_id"""

JOIN_DIMENSIONS = """
    JOIN dim_time USING (time_id) JOIN dim_location USING (location_id)
    JOIN dim_platform USING (platform_id) JOIN dim_device USING (device_id)"""

STATUS = "CASE WHEN successes > 5 AND failures < 5 THEN 'Actualizado' ELSE 'No actualizado' END"


def status_view_sql(fact_table: str) -> str:
    """Build the status view query over ``fact_table``."""
    return f"""
    SELECT quarter, city, province, platform, device_type,
        successes + failures AS total_attempts, {STATUS} AS update_status
    FROM (SELECT {GRAIN_COLUMNS}, {SUMS} FROM {fact_table} {JOIN_DIMENSIONS} GROUP BY ALL)"""


VIEW = f"status_view AS ({status_view_sql('fact_usage')})"

CREDITED_OS = """credited AS (
    SELECT device_type, first(os ORDER BY device_id) AS credited_os FROM dim_device GROUP BY ALL
)"""

LATEST_COUNTS = f"""newest AS (
    SELECT {ID_COLUMNS}, last(successes ORDER BY seq) AS successes,
        last(failures ORDER BY seq) AS failures, min(seq) AS first_seq, max(seq) AS last_seq
    FROM usage_batches WHERE {IDS_NOT_NULL} GROUP BY ALL
), kept AS (
    SELECT usage_id, {ID_COLUMNS},
        if(last_seq IS NULL, f.successes, n.successes) AS successes,
        if(last_seq IS NULL, f.failures, n.failures) AS failures, last_seq
    FROM fact_usage f LEFT JOIN newest n USING ({ID_COLUMNS})
), unmatched AS (
    SELECT * FROM newest ANTI JOIN fact_usage USING ({ID_COLUMNS})
)"""


def extended_dimension_sql(
    dim_table: str,
    id_column: str,
    natural_key: str,
    source_table: str,
    attributes: str = "",
) -> str:
    """Build a query for ``dim_table`` plus the first source row, by seq, per new natural key."""
    match_condition = " AND ".join(
        f"d.{name} IS NOT DISTINCT FROM o.{name}" for name in natural_key.split(", ")
    )
    return f"""
    SELECT * FROM {dim_table}
    UNION ALL
    SELECT (SELECT coalesce(max({id_column}), 0) FROM {dim_table}) + row_number() OVER (ORDER BY seq),
        {natural_key}, {attributes}
    FROM (SELECT * FROM {source_table} QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY seq) = 1) o
    WHERE NOT EXISTS (SELECT 1 FROM {dim_table} d WHERE {match_condition})"""


# Parse csv_lines into rows, excluding malformed files.
CSV_ROWS = r"""
numbered AS (
    SELECT file_id, line, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no
    FROM csv_lines WHERE trim(line, ' ') != ''
), fielded AS (
    SELECT file_id, record_no, if(record_no = 0, ltrim(line, chr(65279)), line) || ',' AS text,
        regexp_full_match(text, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
        list_transform(
            regexp_extract_all(text, '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1),
            lambda f: if(
                starts_with(f, '"'),
                replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(f, '^"(?:[^"]|"")*"', ''),
                f
            )
        ) AS fields
    FROM numbered
), headers AS (
    SELECT file_id, first(fields ORDER BY record_no) AS names FROM fielded GROUP BY file_id
    HAVING bool_and(closed) AND max(len(fields)) = len(names) AND list_has_all(names, [
        'Fecha', 'Localidad', 'Plataforma', 'Conexion Exitosa', 'Dispositivo', 'Sistema Operativo'
    ])
), valued AS (
    SELECT file_id, record_no, names, list_transform(fields, lambda f: if(f IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, f)) AS cells
    FROM fielded JOIN headers USING (file_id) WHERE record_no > 0
), csv_rows AS (
    SELECT file_id, record_no,
        cells[list_position(names, 'Fecha')] AS event_date,
        cells[list_position(names, 'Localidad')] AS locality,
        cells[list_position(names, 'Plataforma')] AS platform,
        try_cast(regexp_extract(
            cells[list_position(names, 'Conexion Exitosa')], '^([+-]?[0-9]+)(\.0+)?$', 1
        ) AS INT) AS success,
        cells[list_position(names, 'Dispositivo')] AS device_type,
        cells[list_position(names, 'Sistema Operativo')] AS os
    FROM valued
)"""

CSV_LOG = f"""{CSV_ROWS}, csv_log AS (
    SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS seq FROM csv_rows
), {parsed_log_sql('csv_log')}"""
