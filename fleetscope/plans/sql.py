"""Shared DuckDB fragments for the reference SQL kept beside each job.

Each job module states, as a top-level ``*_SQL`` constant, what the job
returns in plain SQL over the same tables (registered as views under their
table names). The test suite runs that SQL in DuckDB and compares it with
the Spark result. The fragments below decode the topics the same way the
Spark codec does: integers must be JSON integers within 32 bits, event_time
must be ISO text, and anything that is not a JSON object decodes to nulls.
"""

# Integer field: a JSON integer that fits 32 bits, else null.
_INT = (
    "CASE WHEN json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract_string(obj, '$.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
    "THEN CAST(json_extract_string(obj, '$.{f}') AS INTEGER) END"
)
# Text field: a JSON string as is, any other value as its text.
_TEXT = "json_extract_string(obj, '$.{f}')"
# event_time: ISO text without zone, optional 1-6 fraction digits, as UTC.
_TIME = (
    "CASE WHEN json_type(obj, '$.event_time') = 'VARCHAR' AND regexp_full_match("
    "json_extract_string(obj, '$.event_time'), '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
    "THEN TRY_CAST(replace(json_extract_string(obj, '$.event_time'), 'T', ' ') AS TIMESTAMP) END"
)
# expected_gear on enriched lines: any number with a zero fraction, in 32 bits.
_WHOLE = (
    "CASE WHEN json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND TRY_CAST(json_extract_string(obj, '$.{f}') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 "
    "AND TRY_CAST(json_extract_string(obj, '$.{f}') AS DOUBLE) = "
    "floor(TRY_CAST(json_extract_string(obj, '$.{f}') AS DOUBLE)) "
    "THEN CAST(TRY_CAST(json_extract_string(obj, '$.{f}') AS DOUBLE) AS INTEGER) END"
)


def _fields(kinds: dict[str, str]) -> str:
    return ",\n    ".join(f"{kind.format(f=name)} AS {name}" for name, kind in kinds.items())


READING_FIELDS = _fields(
    {"event_id": _TEXT, "event_time": _TIME, "car_id": _INT, "speed": _INT, "rpm": _INT, "gear": _INT}
)

# decoded: every sensor_messages record with its six decoded fields.
DECODED_CTE = f"""
msg AS (
  SELECT kafka_partition, kafka_offset, kafka_time AT TIME ZONE 'UTC' AS kafka_time,
         msg_key, value, try(decode(value)) AS txt
  FROM sensor_messages
), msg_obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM msg
), decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_time, msg_key, value, obj,
    {READING_FIELDS}
  FROM msg_obj
)"""

# profiles: registered cars whose model and color resolve.
PROFILES_CTE = """
profiles AS (
  SELECT c.car_id, c.driver_id, m.car_brand AS brand_name, m.car_model AS model_name, k.color_name
  FROM cars c JOIN car_models m ON c.model_id = m.model_id JOIN car_colors k ON c.color_id = k.color_id
)"""

# enriched: decoded readings of resolvable cars, with expected_gear.
ENRICHED_CTE = f"""{DECODED_CTE},{PROFILES_CTE},
enriched AS (
  SELECT d.event_id, d.event_time, d.car_id, d.speed, d.rpm, d.gear,
         CAST(floor((CAST(d.speed AS BIGINT) + 15) / 30) AS INTEGER) AS expected_gear,
         p.driver_id, p.brand_name, p.model_name, p.color_name,
         d.kafka_partition, d.kafka_offset, d.kafka_time
  FROM decoded d JOIN profiles p ON d.car_id = p.car_id
)"""

# flagged: enriched readings with the three rule flags and the alert flag.
FLAGGED_CTE = f"""{ENRICHED_CTE},
flagged AS (
  SELECT *, speed > 120 AS is_speeding, expected_gear <> gear AS is_wrong_gear, rpm > 6000 AS is_high_rpm,
         (speed > 120 OR expected_gear <> gear OR rpm > 6000) AS is_alert
  FROM enriched
)"""

ENRICHED_SELECT = (
    "event_id, event_time, car_id, speed, rpm, gear, expected_gear, driver_id, brand_name, model_name, color_name"
)

ENRICHED_WIRE_FIELDS = _fields(
    {
        "event_id": _TEXT,
        "event_time": _TIME,
        "car_id": _INT,
        "speed": _INT,
        "rpm": _INT,
        "gear": _INT,
        "expected_gear": _WHOLE,
        "driver_id": _INT,
        "brand_name": _TEXT,
        "model_name": _TEXT,
        "color_name": _TEXT,
    }
)

# enriched_lines: each enriched_messages line decoded.
ENRICHED_LINES_CTE = f"""
line_obj AS (
  SELECT value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM enriched_messages
), enriched_lines AS (
  SELECT value, obj, {ENRICHED_WIRE_FIELDS}
  FROM line_obj
)"""
