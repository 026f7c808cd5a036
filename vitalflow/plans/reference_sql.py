"""Reference SQL (DuckDB dialect) for the snapshot queries, used by the tests.

Each constant states, in plain SQL over the raw feed tables (registered as
views named ``registrations``, ``gym_logins``, ``envelopes``,
``relay_envelopes``, ``calendar_days`` and ``landing_files``), what the query
of the same name in :mod:`vitalflow.plans.queries` returns.  It is a
brute-force statement of the semantics: plain joins and windows, no buckets or
pre-aggregation.  JSON fields are read with the same rules the Spark parser
applies: malformed text gives NULL fields and a field of the wrong JSON type is
NULL on its own.  Where a query leaves a choice open (which registration
survives, which of two tied profile events wins), the SQL pins the same choice
the query makes.
"""

from __future__ import annotations

_MAX_SECONDS = "9223372036854"


def _safe(v: str) -> str:
    """The JSON text when valid, else the JSON literal null (json_type raises on invalid text)."""
    return f"(CASE WHEN json_valid({v}) THEN {v} ELSE 'null' END)"


def _obj(v: str = "value") -> str:
    return f"(json_type({_safe(v)}) = 'OBJECT')"


def _int(field: str, typ: str = "BIGINT", v: str = "value") -> str:
    v = _safe(v)
    return (f"(CASE WHEN {_obj(v)} AND json_type({v}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({v}, '$.{field}') AS {typ}) END)")


def _dbl(field: str, v: str = "value") -> str:
    v = _safe(v)
    return (f"(CASE WHEN {_obj(v)} AND json_type({v}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({v}, '$.{field}') AS DOUBLE) END)")


def _str(field: str, v: str = "value") -> str:
    v = _safe(v)
    return (f"(CASE WHEN NOT {_obj(v)} THEN NULL "
            f"WHEN json_type({v}, '$.{field}') = 'VARCHAR' THEN json_extract_string({v}, '$.{field}') "
            f"WHEN json_type({v}, '$.{field}') IN ('NULL') THEN NULL "
            f"ELSE CAST(json_extract({v}, '$.{field}') AS VARCHAR) END)")


def _secs_text(x: str) -> str:
    """Epoch-seconds text to whole seconds, fraction truncated, unparsable to NULL."""
    s = f"TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT)"
    return f"(CASE WHEN abs({s}) <= {_MAX_SECONDS} THEN {s} END)"


def _ts_secs(s: str) -> str:
    return f"(CASE WHEN abs({s}) <= {_MAX_SECONDS} THEN make_timestamp(CAST({s} AS BIGINT) * 1000000) END)"


def _ts_double(d: str) -> str:
    return (f"(CASE WHEN NOT isnan({d}) AND abs({d}) <= {_MAX_SECONDS} "
            f"THEN make_timestamp(CAST(round({d} * 1000000) AS BIGINT)) END)")


def _whole(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000000)"


def _mask(mac: str) -> str:
    return f"(substr({mac}, 1, 8) || ':XX:XX:XX')"


# ---------------------------------------------------------------- shared CTE bodies

CLEAN_REGISTRATIONS = f"""
SELECT CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id,
       device_id,
       lower(mac_address) AS mac_address,
       make_timestamp({_secs_text('registration_timestamp')} * 1000000) AS registration_timestamp
FROM registrations
"""

USERS_BODY = f"""
SELECT user_id, device_id, mac_address, registration_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY registration_timestamp NULLS LAST, device_id NULLS LAST, mac_address NULLS LAST) AS rn
  FROM ({CLEAN_REGISTRATIONS})
) WHERE rn = 1
"""

GYM_LOGS_BODY = f"""
SELECT mac_address, gym, make_timestamp(li * 1000000) AS login, make_timestamp(lo * 1000000) AS logout,
       CAST(lo - li AS DOUBLE) / 60 AS duration_minutes
FROM (SELECT *, {_secs_text('login')} AS li, {_secs_text('logout')} AS lo FROM gym_logins)
"""

HEART_RATE_BODY = f"""
SELECT device_id, {_ts_secs('t')} AS time, heartrate, heartrate BETWEEN 40 AND 220 AS valid
FROM (SELECT {_int('device_id')} AS device_id, {_int('time')} AS t, {_dbl('heartrate')} AS heartrate
      FROM envelopes WHERE topic = 'bpm')
WHERE heartrate > 0
"""

WORKOUTS_BODY = f"""
SELECT {_int('user_id', 'INTEGER')} AS user_id, {_int('workout_id', 'INTEGER')} AS workout_id,
       {_ts_double(_dbl('timestamp'))} AS time, {_str('action')} AS action,
       {_int('session_id', 'INTEGER')} AS session_id
FROM envelopes WHERE topic = 'workout'
"""

PROFILE_EVENTS_BODY = f"""
SELECT "partition", "offset", {_int('user_id', 'INTEGER')} AS user_id, {_str('update_type')} AS update_type,
       {_str('dob')} AS dob, {_str('sex')} AS sex, {_str('gender')} AS gender,
       {_str('first_name')} AS first_name, {_str('last_name')} AS last_name,
       {_str('address.street_address')} AS street_address, {_str('address.city')} AS city,
       {_str('address.state')} AS state, {_int('address.zip', 'INTEGER')} AS zip,
       {_ts_double(_dbl('timestamp'))} AS updated, {_dbl('timestamp')} AS ts
FROM envelopes WHERE topic = 'user_info'
"""

USER_PROFILE_BODY = f"""
SELECT user_id, dob, sex, gender, first_name, last_name, street_address, city, state, zip, updated FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, "offset" DESC, "partition" DESC) AS rn
  FROM ({PROFILE_EVENTS_BODY}) WHERE user_id IS NOT NULL
) WHERE rn = 1 AND update_type <> 'delete'
"""

_DOB_DATE = ("(CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
             "THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END)")
_AGE = f"CAST(floor(date_diff('day', {_DOB_DATE}, current_date) / 365.25) AS BIGINT)"


def _age_group(age: str, unknown: str | None = None) -> str:
    head = f"WHEN {age} IS NULL THEN '{unknown}' " if unknown is not None else ""
    return (f"(CASE {head}WHEN {age} < 18 THEN 'under 18' WHEN {age} < 35 THEN '18-34' "
            f"WHEN {age} < 50 THEN '35-49' WHEN {age} < 65 THEN '50-64' ELSE '65+' END)")


USER_AGES_BODY = f"""
SELECT *, {_age_group('age')} AS age_group FROM (SELECT *, {_AGE} AS age FROM ({USER_PROFILE_BODY}))
"""

USER_BINS_BODY = f"SELECT user_id, age_group, gender, city, state FROM ({USER_AGES_BODY})"


def _completed(workouts: str) -> str:
    return f"""
SELECT s.user_id, s.workout_id, s.session_id, s.time AS start_time, e.time AS end_time
FROM ({workouts}) s JOIN ({workouts}) e
  ON s.user_id = e.user_id AND s.workout_id = e.workout_id AND s.session_id = e.session_id
WHERE s.action = 'start' AND e.action = 'stop'
"""


COMPLETED_BODY = _completed(WORKOUTS_BODY)
DISTINCT_WORKOUTS_BODY = f"SELECT DISTINCT user_id, workout_id, time, action, session_id FROM ({WORKOUTS_BODY})"
COMPLETED_DEDUP_BODY = _completed(DISTINCT_WORKOUTS_BODY)


def _workout_bpm(completed: str, valid_only: bool = False) -> str:
    cond = " AND r.valid" if valid_only else ""
    return f"""
SELECT u.user_id, cw.workout_id, cw.session_id, cw.start_time, cw.end_time, r.time, r.heartrate
FROM ({HEART_RATE_BODY}) r
JOIN ({USERS_BODY}) u ON r.device_id = u.device_id
JOIN ({completed}) cw ON cw.user_id = u.user_id AND r.time BETWEEN cw.start_time AND cw.end_time
WHERE true{cond}
"""


WORKOUT_BPM_BODY = _workout_bpm(COMPLETED_BODY)


def _summary(completed: str, valid_only: bool = False) -> str:
    return f"""
SELECT w.user_id, w.workout_id, w.session_id, u.age_group, u.gender, u.city, u.state,
       min(b.heartrate) AS min_bpm, avg(b.heartrate) AS avg_bpm, max(b.heartrate) AS max_bpm,
       count(b.heartrate) AS num_recordings
FROM ({_workout_bpm(completed, valid_only)}) b
JOIN ({completed}) w ON b.user_id = w.user_id AND b.workout_id = w.workout_id AND b.session_id = w.session_id
JOIN ({USER_BINS_BODY}) u ON b.user_id = u.user_id
GROUP BY w.user_id, w.workout_id, w.session_id, u.age_group, u.gender, u.city, u.state
"""


WORKOUT_DEVICES_BODY = f"""
SELECT u.user_id, u.mac_address, w.workout_id, w.session_id, w.start_time, w.end_time
FROM ({COMPLETED_BODY}) w JOIN ({USERS_BODY}) u ON w.user_id = u.user_id
"""


def _gym(scale: int = 0, normalize: bool = False, mask: bool = False) -> str:
    mac = "lower(l.mac_address)" if normalize else "l.mac_address"
    out_mac = _mask(mac) if mask else mac
    return f"""
SELECT CAST(l.login AS DATE) AS date, l.gym, {out_mac} AS mac_address, w.workout_id, w.session_id,
       CAST(round(CAST({_whole('l.logout')} - {_whole('l.login')} AS DOUBLE) / 60, {scale}) AS DOUBLE) AS minutes_in_gym,
       CAST(round(CAST({_whole('w.end_time')} - {_whole('w.start_time')} AS DOUBLE) / 60, {scale}) AS DOUBLE) AS minutes_exercising
FROM ({GYM_LOGS_BODY}) l
JOIN ({WORKOUT_DEVICES_BODY}) w ON {mac} = w.mac_address AND w.start_time BETWEEN l.login AND l.logout
ORDER BY date, gym, {mac}, session_id
"""


# ---------------------------------------------------------------- per-query reference SQL

USERS = USERS_BODY
GYM_LOGS = GYM_LOGS_BODY
HEART_RATE = HEART_RATE_BODY
WORKOUTS = WORKOUTS_BODY
USER_PROFILE = USER_PROFILE_BODY
USER_AGES = USER_AGES_BODY
USER_BINS = USER_BINS_BODY
USER_BINS_UNKNOWN_AGE = f"""
SELECT user_id, {_age_group('age', 'unknown')} AS age_group, gender, city, state
FROM (SELECT *, {_AGE} AS age FROM ({USER_PROFILE_BODY}))
"""
PROFILE_CHANGE_EVENTS = f"""
SELECT "partition", "offset", user_id, update_type, dob, sex, gender, first_name, last_name,
       street_address, city, state, zip, updated FROM ({PROFILE_EVENTS_BODY})
"""
COMPLETED_WORKOUTS = COMPLETED_BODY
COMPLETED_WORKOUTS_DEDUP = COMPLETED_DEDUP_BODY
WORKOUT_BPM = WORKOUT_BPM_BODY
WORKOUT_BPM_SUMMARY = _summary(COMPLETED_BODY)
WORKOUT_BPM_SUMMARY_DEDUP = _summary(COMPLETED_DEDUP_BODY)
WORKOUT_BPM_SUMMARY_VALID_ONLY = _summary(COMPLETED_BODY, valid_only=True)
GYM_SUMMARY = _gym()
GYM_SUMMARY_TWO_DECIMALS = _gym(scale=2)
GYM_SUMMARY_NORMALIZED_MAC = _gym(normalize=True)
MASKED_GYM_SUMMARY = _gym(mask=True)
WORKOUT_DEVICES = WORKOUT_DEVICES_BODY
READINGS_WITH_OWNER = f"""
SELECT u.user_id, r.device_id, r.time, r.heartrate
FROM ({HEART_RATE_BODY}) r JOIN ({USERS_BODY}) u ON r.device_id = u.device_id
"""
MASKED_USERS = f"SELECT user_id, device_id, {_mask('mac_address')} AS mac_address, registration_timestamp FROM ({USERS_BODY})"
MASKED_GYM_LOGS = f"SELECT {_mask('mac_address')} AS mac_address, gym, login, logout, duration_minutes FROM ({GYM_LOGS_BODY})"
LATEST_WORKOUT_EVENTS = f"""
WITH w AS ({WORKOUTS_BODY}),
m AS (SELECT user_id, workout_id, max(time) AS mt FROM w GROUP BY user_id, workout_id)
SELECT w.user_id, w.workout_id, w.time, w.action, w.session_id
FROM w JOIN m ON w.user_id IS NOT DISTINCT FROM m.user_id AND w.workout_id IS NOT DISTINCT FROM m.workout_id
             AND w.time IS NOT DISTINCT FROM m.mt
"""
UNWRAP_RELAY_ENVELOPES = f"""
SELECT key, "partition", "offset", topic, value, "timestamp",
       CASE WHEN abs("timestamp") <= 9223372036854775 THEN make_timestamp("timestamp" * 1000) END AS event_time
FROM (SELECT key, "partition", "offset", {_str('topic')} AS topic, {_str('value')} AS value,
             {_int('timestamp')} AS "timestamp" FROM relay_envelopes)
WHERE topic IS NOT NULL
"""
UNPAIRED_WORKOUT_EVENTS = f"""
WITH w AS ({WORKOUTS_BODY})
SELECT s.*, 'no_stop' AS problem FROM w s WHERE s.action = 'start' AND NOT EXISTS (
  SELECT 1 FROM w e WHERE e.action = 'stop' AND e.user_id = s.user_id AND e.workout_id = s.workout_id
                      AND e.session_id = s.session_id)
UNION ALL
SELECT e.*, 'no_start' AS problem FROM w e WHERE e.action = 'stop' AND NOT EXISTS (
  SELECT 1 FROM w s WHERE s.action = 'start' AND e.user_id = s.user_id AND e.workout_id = s.workout_id
                      AND e.session_id = s.session_id)
"""
IDLE_GYM_VISITS = f"""
WITH l AS ({GYM_LOGS_BODY}), w AS ({WORKOUT_DEVICES_BODY})
SELECT l.* FROM l WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.mac_address = l.mac_address AND w.start_time BETWEEN l.login AND l.logout)
"""
UNMATCHED_READINGS = f"""
WITH r AS ({HEART_RATE_BODY}), u AS ({USERS_BODY}), cw AS ({COMPLETED_BODY})
SELECT device_id, time, heartrate, reason FROM (
  SELECT r.device_id, r.time, r.heartrate,
         CASE WHEN NOT EXISTS (SELECT 1 FROM u WHERE u.device_id = r.device_id) THEN 'unknown_device'
              WHEN NOT EXISTS (SELECT 1 FROM u JOIN cw ON cw.user_id = u.user_id
                               WHERE u.device_id = r.device_id AND r.time BETWEEN cw.start_time AND cw.end_time)
              THEN 'outside_sessions' END AS reason
  FROM r
) WHERE reason IS NOT NULL
"""
SHARED_DEVICES = f"""
SELECT device_id, count(DISTINCT user_id) AS user_count, list_sort(list(DISTINCT user_id)) AS user_ids
FROM ({CLEAN_REGISTRATIONS}) WHERE device_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT user_id) > 1
"""
REPLAYED_ENVELOPES = """
SELECT topic, "partition", "offset", count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT row(key, value, "timestamp")) = 1 AS same_value,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM envelopes GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""
ENVELOPE_DAILY_COUNTS = """
SELECT topic, date, CAST(year(date) AS VARCHAR) || '-' || CAST(weekofyear(date) AS VARCHAR) AS week_part,
       messages, distinct_messages, distinct_keys
FROM (SELECT topic, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date, count(*) AS messages,
             count(DISTINCT row("partition", "offset")) AS distinct_messages, count(DISTINCT key) AS distinct_keys
      FROM envelopes GROUP BY 1, 2)
"""


def _rejects(topic: str, checks: list[str]) -> str:
    missing = " OR ".join(f"{c} IS NULL" for c in checks)
    return f"""
SELECT topic, "partition", "offset", key, value, file_name,
       CASE WHEN NOT coalesce({_obj()}, false) THEN 'unparsable' WHEN {missing} THEN 'missing_field' END AS reason
FROM envelopes WHERE topic = '{topic}'
"""


PAYLOAD_REJECTS = f"""
SELECT * FROM (
{_rejects('bpm', [_int('device_id'), _int('time'), _dbl('heartrate')])}
UNION ALL
{_rejects('workout', [_int('user_id', 'INTEGER'), _int('workout_id', 'INTEGER'), _dbl('timestamp'), _str('action'), _int('session_id', 'INTEGER')])}
UNION ALL
{_rejects('user_info', [_int('user_id', 'INTEGER'), _str('update_type'), _dbl('timestamp')])}
) WHERE reason IS NOT NULL
"""
QUARANTINE_COUNTS = f"""
SELECT topic, reason, file_name, count(*) AS messages, count(DISTINCT row("partition", "offset")) AS distinct_messages
FROM ({PAYLOAD_REJECTS}) GROUP BY topic, reason, file_name
"""
LATE_ENVELOPES = """
SELECT e.topic, e."partition", e."offset", e.key, e."timestamp", e.file_name,
       make_timestamp(epoch_us(f.modified)) AS delivered,
       CAST(epoch_us(f.modified) - e."timestamp" * 1000000 AS DOUBLE) / 3600000000 AS lag_hours
FROM envelopes e JOIN landing_files f ON 'landing/' || e.file_name = f.path
WHERE CAST(epoch_us(f.modified) - e."timestamp" * 1000000 AS DOUBLE) / 3600000000 > 24
"""
LANDING_CENSUS = """
WITH f AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name, size_bytes FROM landing_files),
m AS (
  SELECT size_bytes, lower(regexp_extract(name, '\\.([^.]*)$', 1)) AS format,
         list_filter([
           CASE WHEN regexp_full_match(name, '.*registered_users.*\\.csv') THEN 'registrations' END,
           CASE WHEN regexp_full_match(name, '.*gym_logins.*\\.csv') THEN 'gym_logins' END,
           CASE WHEN regexp_full_match(name, '.*_.*\\.json') THEN 'envelopes' END,
           CASE WHEN regexp_full_match(name, '.*date-lookup.*\\.json') THEN 'calendar' END,
           CASE WHEN regexp_full_match(name, '.*relay.*\\.json') THEN 'relay' END
         ], lambda x: x IS NOT NULL) AS feeds
  FROM f)
SELECT feed, format, count(*) AS file_count, sum(size_bytes) AS total_bytes
FROM (SELECT unnest(CASE WHEN len(feeds) > 0 THEN feeds ELSE ['other'] END) AS feed, format, size_bytes FROM m)
GROUP BY feed, format
"""
JOIN_MATCH_COUNTS = f"""
WITH b AS ({WORKOUT_BPM_BODY}), cw AS ({COMPLETED_BODY}), ub AS ({USER_BINS_BODY})
SELECT 'workout_bpm' AS stage, (SELECT count(*) FROM b) AS row_count
UNION ALL SELECT 'completed_workouts', (SELECT count(*) FROM cw)
UNION ALL SELECT 'user_bins', (SELECT count(*) FROM ub)
UNION ALL SELECT 'bpm_x_workouts', (SELECT count(*) FROM b JOIN cw
    ON CAST(b.user_id AS BIGINT) = CAST(cw.user_id AS BIGINT) AND CAST(b.workout_id AS BIGINT) = CAST(cw.workout_id AS BIGINT)
   AND CAST(b.session_id AS BIGINT) = CAST(cw.session_id AS BIGINT))
UNION ALL SELECT 'bpm_x_user_bins', (SELECT count(*) FROM b JOIN ub ON CAST(b.user_id AS BIGINT) = CAST(ub.user_id AS BIGINT))
"""

# Query name -> reference SQL.
USER_PROFILE_HISTORY = f"""
SELECT user_id, updated AS valid_from, valid_to, dob, sex, gender, first_name, last_name, street_address, city, state, zip
FROM (SELECT *, min(updated) OVER (PARTITION BY user_id ORDER BY updated ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id, updated ORDER BY "offset" DESC, "partition" DESC,
                     {", ".join(f"{c} DESC NULLS LAST" for c in ("update_type", "dob", "sex", "gender", "first_name",
                                "last_name", "street_address", "city", "state", "zip"))}) AS rn
            FROM ({PROFILE_EVENTS_BODY}) WHERE user_id IS NOT NULL AND updated IS NOT NULL)
      WHERE rn = 1)
WHERE update_type <> 'delete'
"""

# Cuts each visit at every begin and end of a workout and adds up the pieces that lie in one.
GYM_VISIT_ACTIVITY = f"""
WITH v AS (SELECT *, row_number() OVER () AS visit FROM (
             SELECT DISTINCT lower(mac_address) AS mac_address, gym, login, logout FROM ({GYM_LOGS_BODY}) WHERE login <= logout)),
w AS (SELECT DISTINCT visit, c.user_id, workout_id, session_id, CAST(floor(epoch(start_time)) AS BIGINT) AS s,
             CAST(floor(epoch(CASE WHEN end_time < logout THEN end_time WHEN end_time >= logout THEN logout END)) AS BIGINT) AS e
      FROM v JOIN ({CLEAN_REGISTRATIONS}) r ON r.mac_address = v.mac_address
      JOIN ({COMPLETED_BODY}) c ON c.user_id = r.user_id AND start_time BETWEEN login AND logout),
cuts AS (SELECT visit, s AS t FROM w UNION SELECT visit, e FROM w WHERE e IS NOT NULL),
pieces AS (SELECT visit, t, lead(t) OVER (PARTITION BY visit ORDER BY t) AS u FROM cuts),
busy AS (SELECT visit, sum(u - t) AS seconds FROM (
           SELECT DISTINCT p.visit, t, u FROM pieces p JOIN w ON w.visit = p.visit AND s <= t AND e >= u) GROUP BY visit),
n AS (SELECT visit, count(*) AS workouts FROM (SELECT DISTINCT visit, user_id, workout_id, session_id FROM w) GROUP BY visit)
SELECT mac_address, gym, login, logout, coalesce(workouts, 0) AS workouts,
       CAST(epoch(logout) - epoch(login) AS DOUBLE) / 60 AS minutes_in_gym,
       CAST(coalesce(seconds, 0) AS DOUBLE) / 60 AS minutes_exercising
FROM v LEFT JOIN busy USING (visit) LEFT JOIN n USING (visit)
"""

# Counts the devices present at each login by comparing it with all visits of the gym.
GYM_PEAK_OCCUPANCY = f"""
WITH v AS (SELECT gym, lower(mac_address) AS mac, login, logout FROM ({GYM_LOGS_BODY})
           WHERE gym IS NOT NULL AND mac_address IS NOT NULL AND login <= logout),
t AS (SELECT DISTINCT gym, login AS moment FROM v),
n AS (SELECT t.gym, t.moment, count(DISTINCT v.mac) AS present FROM t JOIN v ON v.gym = t.gym AND t.moment BETWEEN v.login AND v.logout
      GROUP BY t.gym, t.moment),
d AS (SELECT gym, CAST(login AS DATE) AS date, count(DISTINCT mac) AS visitors FROM v GROUP BY 1, 2)
SELECT d.gym, d.date, visitors, present AS peak_devices, moment AS peak_at
FROM d JOIN (SELECT *, row_number() OVER (PARTITION BY gym, CAST(moment AS DATE) ORDER BY present DESC, moment) AS rn FROM n) p
  ON p.gym = d.gym AND CAST(p.moment AS DATE) = d.date AND rn = 1
"""

# Cuts each user's week at every begin and end of a workout and adds up the pieces that lie in one.
WEEKLY_ACTIVITY = f"""
WITH w AS (SELECT user_id, workout_id, session_id, CAST(date_trunc('week', start_time) AS DATE) AS week,
                  {_whole('start_time')} AS s, {_whole('end_time')} AS e
           FROM ({COMPLETED_DEDUP_BODY}) WHERE start_time <= end_time),
cuts AS (SELECT user_id, week, s AS t FROM w UNION SELECT user_id, week, e FROM w),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY user_id, week ORDER BY t) AS u FROM cuts),
busy AS (SELECT user_id, week, sum(u - t) AS seconds FROM (
           SELECT DISTINCT p.user_id, p.week, t, u FROM pieces p JOIN w USING (user_id, week) WHERE s <= t AND e >= u) GROUP BY ALL),
n AS (SELECT user_id, week, count(DISTINCT row(workout_id, session_id)) AS workouts FROM w GROUP BY ALL)
SELECT week AS week_start, age_group, gender, count(*) AS active_users, CAST(sum(workouts) AS BIGINT) AS workouts,
       CAST(sum(coalesce(seconds, 0)) AS DOUBLE) / 60 AS minutes_exercising
FROM n LEFT JOIN busy USING (user_id, week) LEFT JOIN ({USER_BINS_BODY}) b USING (user_id)
GROUP BY week, age_group, gender
"""

# The same report twice, over the messages known a week before the latest delivery and over all.
_KNOWN = """(SELECT * FROM all_envelopes WHERE 'landing/' || file_name IN (
  SELECT path FROM landing_files WHERE modified <= (SELECT max(modified) - INTERVAL 7 DAY FROM landing_files)))"""
_REPORT = WORKOUT_BPM_SUMMARY
REPORT_RESTATEMENTS = f"""
WITH all_envelopes AS (SELECT * FROM envelopes),
a AS ({_REPORT}),
b AS ({_REPORT.replace("FROM envelopes", f"FROM {_KNOWN}")})
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.workout_id, b.workout_id) AS workout_id,
       coalesce(a.session_id, b.session_id) AS session_id,
       CASE WHEN b.user_id IS NULL THEN 'added' WHEN a.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.min_bpm, a.min_bpm, b.avg_bpm, a.avg_bpm, b.max_bpm, a.max_bpm, b.num_recordings, a.num_recordings
FROM a FULL JOIN b ON a.user_id = b.user_id AND a.workout_id = b.workout_id AND a.session_id = b.session_id
WHERE a.user_id IS NULL OR b.user_id IS NULL OR a.min_bpm <> b.min_bpm OR a.max_bpm <> b.max_bpm
   OR a.num_recordings <> b.num_recordings OR abs(a.avg_bpm - b.avg_bpm) > 1e-9 * greatest(a.avg_bpm, b.avg_bpm)
"""


def _table_failures(source: str, field: str, typ: str) -> str:
    pattern = {"double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}.get(typ, "[+-]?[0-9]+")
    text = f"trim(CAST({field} AS VARCHAR))"
    finite = f" AND isfinite(TRY_CAST({text} AS DOUBLE))" if typ == "double" else ""
    return f"""
SELECT '{source}' AS source, '{field}' AS field, '{typ}' AS declared_type, count(*) FILTER ({text} <> '') AS filled,
       count(*) FILTER ({text} <> '' AND NOT coalesce(
         regexp_full_match({text}, '{pattern}') AND TRY_CAST({text} AS {typ}) IS NOT NULL{finite}, false)) AS failed
FROM {source}"""


def _payload_failures(topic: str, path: str, typ: str) -> str:
    right = {"double": f"isfinite({_dbl(path)})", "date": _DOB_DATE.replace("dob", _str("dob")) + " IS NOT NULL"}.get(
        typ, f"{_int(path, 'INTEGER' if typ == 'int' else 'BIGINT')} IS NOT NULL")
    return f"""
SELECT '{topic}' AS source, '{path.split(".")[-1]}' AS field, '{typ}' AS declared_type, count(*) FILTER ({_str(path)} <> '') AS filled,
       count(*) FILTER ({_str(path)} <> '' AND NOT coalesce({right}, false)) AS failed
FROM envelopes WHERE topic = '{topic}'"""


CONVERSION_FAILURES = " UNION ALL ".join(
    [_table_failures(*f) for f in (
        ("registrations", "user_id", "bigint"), ("registrations", "registration_timestamp", "double"),
        ("gym_logins", "login", "double"), ("gym_logins", "logout", "double"), ("calendar_days", "date", "date"),
        *(("calendar_days", c, "int") for c in ("week", "year", "month", "dayofweek", "dayofmonth", "dayofyear")))]
    + [_payload_failures(*f) for f in (
        ("bpm", "device_id", "bigint"), ("bpm", "time", "bigint"), ("bpm", "heartrate", "double"),
        ("workout", "user_id", "int"), ("workout", "workout_id", "int"), ("workout", "session_id", "int"),
        ("workout", "timestamp", "double"), ("user_info", "user_id", "int"), ("user_info", "address.zip", "int"),
        ("user_info", "timestamp", "double"), ("user_info", "dob", "date"))])

REFERENCE_SQL = {
    "conversion_failures": CONVERSION_FAILURES,
    "gym_peak_occupancy": GYM_PEAK_OCCUPANCY,
    "report_restatements": REPORT_RESTATEMENTS,
    "weekly_activity": WEEKLY_ACTIVITY,
    "user_profile_history": USER_PROFILE_HISTORY,
    "gym_visit_activity": GYM_VISIT_ACTIVITY,
    "users": USERS,
    "gym_logs": GYM_LOGS,
    "heart_rate": HEART_RATE,
    "workouts": WORKOUTS,
    "user_profile": USER_PROFILE,
    "user_ages": USER_AGES,
    "user_bins": USER_BINS,
    "user_bins_unknown_age": USER_BINS_UNKNOWN_AGE,
    "profile_change_events": PROFILE_CHANGE_EVENTS,
    "completed_workouts": COMPLETED_WORKOUTS,
    "completed_workouts_dedup": COMPLETED_WORKOUTS_DEDUP,
    "workout_bpm": WORKOUT_BPM,
    "workout_bpm_summary": WORKOUT_BPM_SUMMARY,
    "workout_bpm_summary_dedup": WORKOUT_BPM_SUMMARY_DEDUP,
    "workout_bpm_summary_valid_only": WORKOUT_BPM_SUMMARY_VALID_ONLY,
    "gym_summary": GYM_SUMMARY,
    "gym_summary_two_decimals": GYM_SUMMARY_TWO_DECIMALS,
    "gym_summary_normalized_mac": GYM_SUMMARY_NORMALIZED_MAC,
    "masked_gym_summary": MASKED_GYM_SUMMARY,
    "workout_devices": WORKOUT_DEVICES,
    "readings_with_owner": READINGS_WITH_OWNER,
    "masked_users": MASKED_USERS,
    "masked_gym_logs": MASKED_GYM_LOGS,
    "latest_workout_events": LATEST_WORKOUT_EVENTS,
    "unwrap_relay_envelopes": UNWRAP_RELAY_ENVELOPES,
    "unpaired_workout_events": UNPAIRED_WORKOUT_EVENTS,
    "idle_gym_visits": IDLE_GYM_VISITS,
    "unmatched_readings": UNMATCHED_READINGS,
    "shared_devices": SHARED_DEVICES,
    "replayed_envelopes": REPLAYED_ENVELOPES,
    "envelope_daily_counts": ENVELOPE_DAILY_COUNTS,
    "payload_rejects": PAYLOAD_REJECTS,
    "quarantine_counts": QUARANTINE_COUNTS,
    "late_envelopes": LATE_ENVELOPES,
    "landing_census": LANDING_CENSUS,
    "join_match_counts": JOIN_MATCH_COUNTS,
}
