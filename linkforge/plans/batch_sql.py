r"""The batch queries stated once more as plain SQL (DuckDB dialect).

Each constant is one SELECT over the landed tables registered as views under
their own names (applicant_lines, gig_lines, contact_lines). The statements
say *what* a query returns in the most direct set form, without any of the
scale measures of the Spark plans (skew splits, checkpoints, pointer
jumping); the tests run both and compare the rows.

The shared pieces are common table expressions composed with Python string
formatting, so every constant is a complete, self-contained statement.
"""

from __future__ import annotations

import re

# Unicode white space: the characters Python's str.isspace accepts.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _email(x: str) -> str:
    s = f"lower({_strip(x)})"
    return (f"(CASE WHEN regexp_full_match({s}, "
            r"'^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$') "
            f"THEN {s} ELSE '' END)")


def _phone(x: str) -> str:
    d = f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"
    local = (f"(CASE WHEN length({d}) = 12 AND starts_with({d}, '91') THEN substr({d}, 3) "
             f"WHEN length({d}) = 11 AND starts_with({d}, '0') THEN substr({d}, 2) "
             f"ELSE {d} END)")
    return f"(CASE WHEN length({local}) = 10 THEN {local} ELSE '' END)"


def _cap(w: str) -> str:
    return f"(upper(substr({w}, 1, 1)) || lower(substr({w}, 2)))"


def _name(x: str) -> str:
    s = f"regexp_replace({_strip(x)}, '{_WS}+', ' ', 'g')"
    words = (f"list_transform(string_split({s}, ' '), lambda w: CASE WHEN length(w) <= 2 "
             f"AND ends_with(w, '.') THEN w ELSE {_cap('w')} END)")
    return f"(CASE WHEN {s} = '' THEN '' ELSE array_to_string({words}, ' ') END)"


def _city(x: str) -> str:
    s = _strip(x)
    runs = f"regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    title = f"array_to_string(list_transform({runs}, lambda w: {_cap('w')}), '')"
    return (f"(CASE lower({s}) WHEN 'gurgaon' THEN 'Gurugram' WHEN 'gurugram' THEN 'Gurugram' "
            f"WHEN 'bengaluru' THEN 'Bengaluru' WHEN 'bangalore' THEN 'Bengaluru' "
            f"WHEN 'noida' THEN 'Noida' WHEN 'pune' THEN 'Pune' WHEN 'delhi' THEN 'Delhi NCR' "
            f"WHEN 'new delhi' THEN 'Delhi NCR' WHEN 'delhi ncr' THEN 'Delhi NCR' "
            f"ELSE {title} END)")


def _skills(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), "
            f"lambda t: lower({_strip('t')})), lambda t: t <> '')")


def _decimal(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _ctc(x: str) -> str:
    s = _strip(x)
    v = f"TRY_CAST({s} AS DECIMAL(38, 10))"
    return (f"(CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN "
            f"CAST(CASE WHEN {v} > 100 THEN round_even({v} / 100000, 2) "
            f"ELSE round_even({v}, 2) END AS DOUBLE) END)")


def _integer(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END)"


def _verified(x: str) -> str:
    return f"(lower({_strip(x)}) IN ('y', 'yes', 'verified', 'true', '1'))"


def _rate(x: str, part: str) -> str:
    s = f"lower({_strip(x)})"
    kept = f"regexp_replace({s}, '[^0-9.]', '', 'g')"
    ok = f"regexp_full_match({kept}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
    amount = f"(CASE WHEN {ok} THEN TRY_CAST({kept} AS DOUBLE) END)"
    if part == "valid":
        return ok
    if part == "hourly":
        return f"(CASE WHEN contains({s}, 'hr') THEN {amount} END)"
    return (f"(CASE WHEN NOT contains({s}, 'hr') AND contains({s}, 'month') THEN "
            f"CASE WHEN contains({s}, 'k') THEN {amount} * 1000 ELSE {amount} END END)")


def _date(x: str) -> str:
    s = _strip(x)
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def mk(y: str, m: str, d: str) -> str:
        return (f"strftime(try_strptime({y} || '-' || CAST({m} AS VARCHAR) || '-' || {d}, "
                f"'%Y-%m-%d'), '%Y-%m-%d')")

    def g(p: str, i: int) -> str:
        return f"regexp_extract({s}, '{p}', {i})"

    ymd = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmy = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
    mdy = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dby = f"^([0-9]{{1,2}}){_WS}+([A-Za-z]{{3}}){_WS}+([0-9]{{4}})$"
    ysl = "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    mon = f"list_position({months}, lower({g(dby, 2)}))"
    return ("coalesce("
            f"CASE WHEN regexp_matches({s}, '{ymd}') THEN {mk(g(ymd, 1), g(ymd, 2), g(ymd, 3))} END, "
            f"CASE WHEN regexp_matches({s}, '{dmy}') THEN {mk(g(dmy, 3), g(dmy, 2), g(dmy, 1))} END, "
            f"CASE WHEN regexp_matches({s}, '{mdy}') THEN {mk(g(mdy, 3), g(mdy, 1), g(mdy, 2))} END, "
            f"CASE WHEN regexp_matches({s}, '{dby}') AND {mon} > 0 "
            f"THEN {mk(g(dby, 3), mon, g(dby, 1))} END, "
            f"CASE WHEN regexp_matches({s}, '{ysl}') THEN {mk(g(ysl, 1), g(ysl, 2), g(ysl, 3))} END, "
            f"{s})")


_UNQUOTE = """CASE WHEN starts_with(t, '"')
            THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                 || regexp_extract(t, '^"((?:[^"]|"")*)"?(.*)$', 2)
            ELSE t END"""

# Current delivery of every line, parsed into fields and tagged with its issue.
CLASSIFIED_LINES = f"""
lines AS (
    SELECT 'naukri' AS source_system, 1 AS rank, file_name, line_no, line, landed_at FROM applicant_lines
    UNION ALL SELECT 'gig_workers', 2, file_name, line_no, line, landed_at FROM gig_lines
    UNION ALL SELECT 'cbnexus', 3, file_name, line_no, line, landed_at FROM contact_lines
),
cur AS (
    SELECT source_system, rank, file_name, line_no,
           arg_max(line, landed_at) AS line, max(landed_at) AS landed_at
    FROM lines GROUP BY source_system, rank, file_name, line_no
),
parsed AS (
    SELECT source_system, rank, file_name AS source_file, line_no AS line_number, landed_at,
           list_transform(regexp_extract_all(
               ',' || regexp_replace(regexp_replace(coalesce(line, ''), '^' || chr(65279), ''),
                                     '\\r$', ''),
               ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
               lambda t: {_UNQUOTE}) AS f
    FROM cur WHERE line_no > 1
),
classified AS (
    SELECT *, array_to_string(f, ',') AS raw_line_content,
        CASE WHEN len(f) = 0 OR list_bool_and(list_transform(f, lambda x: {_strip('x')} = ''))
                 THEN 'BLANK_ROW'
             WHEN source_system = 'cbnexus' AND lower({_strip("coalesce(f[1], '')")}) = 'name'
                  AND lower({_strip("coalesce(f[2], '')")}) = 'phone number'
                 THEN 'DUPLICATE_HEADER'
             WHEN source_system = 'gig_workers' AND {_email("coalesce(f[1], '')")} = ''
                  AND {_email("coalesce(f[2], '')")} <> ''
                 THEN 'COLUMN_SHIFT'
        END AS issue_type
    FROM parsed
)"""


def _fld(i: int) -> str:
    return f"coalesce(f[{i + 1}], '')"


def _shifted_gig(i_normal: int, i_shifted: int) -> str:
    return (f"CASE WHEN issue_type = 'COLUMN_SHIFT' THEN {_fld(i_shifted)} "
            f"ELSE {_fld(i_normal)} END")


_STAGED = f"""
stage_naukri AS (
    SELECT source_system, source_file, line_number,
           {_fld(0)} AS raw_candidate_name, {_fld(1)} AS raw_email, {_fld(2)} AS raw_phone,
           {_fld(3)} AS raw_current_city, {_fld(4)} AS raw_total_experience,
           {_fld(5)} AS raw_expected_ctc, {_fld(6)} AS raw_application_date,
           {_fld(7)} AS raw_skills, raw_line_content
    FROM classified WHERE source_system = 'naukri' AND issue_type IS NULL
),
stage_gig AS (
    SELECT source_system, source_file, line_number,
           {_shifted_gig(0, 1)} AS raw_email_id, {_shifted_gig(1, 2)} AS raw_worker_name,
           {_shifted_gig(2, 3)} AS raw_rate, {_shifted_gig(3, 4)} AS raw_location,
           {_shifted_gig(4, 5)} AS raw_status, {_shifted_gig(5, 0)} AS raw_skill_tags,
           coalesce(issue_type = 'COLUMN_SHIFT', false) AS was_malformed,
           CASE WHEN issue_type = 'COLUMN_SHIFT' THEN 'Structural Column Shift: Field 0 fails '
                || 'email format, Field 1 contains valid email' END AS recovery_reason,
           raw_line_content
    FROM classified WHERE source_system = 'gig_workers'
         AND (issue_type IS NULL OR issue_type = 'COLUMN_SHIFT')
),
stage_contacts AS (
    SELECT source_system, source_file, line_number,
           {_fld(0)} AS raw_name, {_fld(1)} AS raw_phone_number, {_fld(2)} AS raw_city,
           {_fld(3)} AS raw_verified, {_fld(4)} AS raw_projects_completed, raw_line_content
    FROM classified WHERE source_system = 'cbnexus' AND issue_type IS NULL
)"""

_WITH_STAGED = f"WITH {CLASSIFIED_LINES},{_STAGED}"

STAGE_APPLICANTS = f"{_WITH_STAGED}\nSELECT * FROM stage_naukri"
STAGE_GIG_WORKERS = f"{_WITH_STAGED}\nSELECT * FROM stage_gig"
STAGE_CONTACTS = f"{_WITH_STAGED}\nSELECT * FROM stage_contacts"

_QUARANTINE = """
quarantine AS (
    SELECT source_system, source_file AS file_name, line_number, issue_type, raw_line_content,
           CASE WHEN issue_type = 'COLUMN_SHIFT' THEN 'RE_MAPPED_AND_INGESTED'
                ELSE 'DROPPED' END AS resolution_action
    FROM classified WHERE issue_type IS NOT NULL
)"""

QUARANTINE_LOG = f"WITH {CLASSIFIED_LINES},{_QUARANTINE}\nSELECT * FROM quarantine"

ISSUE_COUNTS = (f"WITH {CLASSIFIED_LINES},{_QUARANTINE}\n"
                "SELECT source_system, issue_type, count(*) AS lines FROM quarantine "
                "GROUP BY source_system, issue_type")


def _norm_select(source_cols: dict[str, tuple[str, str]], out: str) -> str:
    """Union of (lineage, raw, normalized) over the staged tables of some sources."""
    parts = [f"SELECT source_system, source_file, line_number, {col} AS raw, {expr(col)} AS {out} "
             f"FROM {table}" for table, (col, expr) in source_cols.items()]
    return f"{_WITH_STAGED}\n" + "\nUNION ALL ".join(parts)


NORM_NAME = _norm_select({"stage_naukri": ("raw_candidate_name", _name),
                          "stage_gig": ("raw_worker_name", _name),
                          "stage_contacts": ("raw_name", _name)}, "name")
NORM_EMAIL = _norm_select({"stage_naukri": ("raw_email", _email),
                           "stage_gig": ("raw_email_id", _email)}, "email")
NORM_PHONE = _norm_select({"stage_naukri": ("raw_phone", _phone),
                           "stage_contacts": ("raw_phone_number", _phone)}, "phone")
NORM_CITY = _norm_select({"stage_naukri": ("raw_current_city", _city),
                          "stage_gig": ("raw_location", _city),
                          "stage_contacts": ("raw_city", _city)}, "city")
NORM_DATE = _norm_select({"stage_naukri": ("raw_application_date", _date)}, "iso_date")
NORM_CTC = _norm_select({"stage_naukri": ("raw_expected_ctc", _ctc)}, "ctc_lpa")
NORM_VERIFIED = _norm_select({"stage_contacts": ("raw_verified", _verified)}, "is_verified")
NORM_SKILLS = _norm_select({"stage_naukri": ("raw_skills", _skills),
                            "stage_gig": ("raw_skill_tags", _skills)}, "skills")
NORM_STATUS = _norm_select({"stage_gig": ("raw_status", lambda c: f"lower({_strip(c)})")},
                           "status")
PARSE_PROJECTS = _norm_select({"stage_contacts": ("raw_projects_completed", _integer)},
                              "projects")
NORM_RATE = (f"{_WITH_STAGED}\nSELECT source_system, source_file, line_number, raw_rate AS raw, "
             f"{_rate('raw_rate', 'hourly')} AS hourly, {_rate('raw_rate', 'monthly')} AS monthly, "
             f"{_rate('raw_rate', 'valid')} AS valid FROM stage_gig")
PARSE_EXPERIENCE = (f"{_WITH_STAGED}\nSELECT source_system, source_file, line_number, "
                    "raw_total_experience AS raw, raw_total_experience <> '' AS present, "
                    f"{_decimal('raw_total_experience')} AS experience_years, "
                    f"raw_total_experience <> '' AND {_decimal('raw_total_experience')} IS NULL "
                    "AS bad_value FROM stage_naukri")

# Records of all sources in the global order o with their match keys, the
# first holder of every email, phone and (name, city), each record's rule and
# parent, and the root reached by following parents (a recursive walk).
_RESOLVED = f"""
records AS (
    SELECT row_number() OVER (ORDER BY rank, source_file, line_number) AS o, *,
           lower(name) AS kn, lower(city) AS kc
    FROM (
        SELECT 1 AS rank, source_system, source_file, line_number, raw_line_content,
               {_name('raw_candidate_name')} AS name, {_email('raw_email')} AS e,
               {_phone('raw_phone')} AS p, {_city('raw_current_city')} AS city
        FROM stage_naukri
        UNION ALL
        SELECT 2, source_system, source_file, line_number, raw_line_content,
               {_name('raw_worker_name')}, {_email('raw_email_id')}, '', {_city('raw_location')}
        FROM stage_gig
        UNION ALL
        SELECT 3, source_system, source_file, line_number, raw_line_content,
               {_name('raw_name')}, '', {_phone('raw_phone_number')}, {_city('raw_city')}
        FROM stage_contacts)
),
first_email AS (SELECT e, min(o) AS fo FROM records WHERE e <> '' GROUP BY e),
first_phone AS (SELECT p, min(o) AS fo FROM records WHERE p <> '' GROUP BY p),
tiered AS (
    SELECT r.*,
           r.rank IN (1, 2) AND coalesce(fe.fo < r.o, false) AS m1a,
           r.rank IN (1, 3) AND NOT (r.rank IN (1, 2) AND coalesce(fe.fo < r.o, false))
               AND coalesce(fp.fo < r.o, false) AS m1b,
           fe.fo AS email_parent, fp.fo AS phone_parent
    FROM records r LEFT JOIN first_email fe ON r.e = fe.e LEFT JOIN first_phone fp ON r.p = fp.p
),
first_key AS (
    SELECT kn, kc, min(o) AS fo FROM tiered
    WHERE NOT m1a AND NOT m1b AND kn <> '' AND kc <> '' GROUP BY kn, kc
),
edges AS (
    SELECT t.*, c.o AS cand_o, c.e AS cand_e, c.p AS cand_p,
        CASE WHEN t.m1a THEN 'RULE_1A_EXACT_EMAIL'
             WHEN t.m1b THEN 'RULE_1B_EXACT_PHONE'
             WHEN t.rank = 1 OR c.o IS NULL THEN 'INITIAL_RECORD'
             WHEN t.rank = 2 AND t.e <> '' AND c.e <> '' THEN 'RULE_3A_CONFLICT_SEPARATE_PROFILE'
             WHEN t.rank = 3 AND t.p <> '' AND c.p <> '' THEN 'RULE_3A_CONFLICT_SEPARATE_PROFILE'
             ELSE 'RULE_2_NAME_CITY' END AS match_rule_applied
    FROM tiered t
    LEFT JOIN first_key k ON NOT t.m1a AND NOT t.m1b AND t.rank IN (2, 3)
         AND t.kn <> '' AND t.kc <> '' AND t.kn = k.kn AND t.kc = k.kc AND k.fo < t.o
    LEFT JOIN records c ON c.o = k.fo
),
parents AS (
    SELECT *, CASE match_rule_applied WHEN 'RULE_1A_EXACT_EMAIL' THEN email_parent
                  WHEN 'RULE_1B_EXACT_PHONE' THEN phone_parent
                  WHEN 'RULE_2_NAME_CITY' THEN cand_o ELSE o END AS parent_o
    FROM edges
),
walk(o, at_o) AS (
    SELECT o, parent_o FROM parents
    UNION
    SELECT w.o, p.parent_o FROM walk w JOIN parents p ON p.o = w.at_o WHERE p.parent_o < p.o
),
roots AS (SELECT o, min(at_o) AS root_o FROM walk GROUP BY o),
person_ids AS (
    SELECT o AS root_o, row_number() OVER (ORDER BY o) AS person_id FROM parents
    WHERE match_rule_applied IN ('INITIAL_RECORD', 'RULE_3A_CONFLICT_SEPARATE_PROFILE')
),
resolved AS (
    SELECT p.*, r.root_o, i.person_id,
           CASE p.match_rule_applied WHEN 'RULE_2_NAME_CITY' THEN 'MEDIUM_CONFIDENCE'
                WHEN 'RULE_3A_CONFLICT_SEPARATE_PROFILE' THEN 'MANUAL_REVIEW'
                ELSE 'HIGH_CONFIDENCE' END AS match_confidence
    FROM parents p JOIN roots r ON p.o = r.o JOIN person_ids i ON i.root_o = r.root_o
),
persons AS (
    SELECT person_id, name AS canonical_name, e AS primary_email, p AS primary_phone,
           city AS canonical_city
    FROM resolved WHERE o = root_o
)"""

_WITH_RESOLVED = f"WITH RECURSIVE {CLASSIFIED_LINES},{_STAGED},{_RESOLVED}"

MATCH_EDGES = (f"{_WITH_RESOLVED}\nSELECT c.source_system, c.source_file, c.line_number, "
               "p.source_system AS parent_source_system, p.source_file AS parent_file, "
               "p.line_number AS parent_line_number, c.match_rule_applied "
               "FROM parents c JOIN records p ON p.o = c.parent_o")

PERSON_SOURCE_MAPPINGS = (f"{_WITH_RESOLVED}\nSELECT person_id, source_system, source_file, "
                          "line_number AS source_line_number, match_confidence, "
                          "match_rule_applied FROM resolved")

PERSONS = f"{_WITH_RESOLVED}\nSELECT * FROM persons"

PERSON_EMAILS = f"""{_WITH_RESOLVED}
SELECT person_id, e AS email_address, arg_min(rank = 1, o) AS is_primary,
       arg_min(source_system, o) AS source_system
FROM resolved WHERE e <> '' GROUP BY person_id, e"""

PERSON_PHONES = f"""{_WITH_RESOLVED}
SELECT person_id, p AS phone_number, arg_min(rank = 1, o) AS is_primary,
       arg_min(source_system, o) AS source_system
FROM resolved WHERE p <> '' GROUP BY person_id, p"""

_SKILL_ROWS = f"""
skill_rows AS (
    SELECT r.person_id, r.source_system, unnest({_skills('s.raw_skills')}) AS skill_name
    FROM resolved r JOIN stage_naukri s USING (source_system, source_file, line_number)
    UNION ALL
    SELECT r.person_id, r.source_system, unnest({_skills('s.raw_skill_tags')}) AS skill_name
    FROM resolved r JOIN stage_gig s USING (source_system, source_file, line_number)
)"""

CANDIDATE_SKILLS = (f"{_WITH_RESOLVED},{_SKILL_ROWS}\n"
                    "SELECT DISTINCT person_id, skill_name, source_system FROM skill_rows")

_PROFILES = f"""
prof_naukri AS (
    SELECT r.person_id,
           arg_max_null({_decimal('s.raw_total_experience')}, r.o)
               FILTER (WHERE s.raw_total_experience <> '') AS experience_years,
           arg_max_null({_ctc('s.raw_expected_ctc')}, r.o)
               FILTER (WHERE s.raw_expected_ctc <> '') AS expected_ctc_lpa
    FROM resolved r JOIN stage_naukri s USING (source_system, source_file, line_number)
    GROUP BY r.person_id
),
prof_gig AS (
    SELECT r.person_id,
           arg_max({_rate('s.raw_rate', 'hourly')}, r.o)
               FILTER (WHERE {_rate('s.raw_rate', 'hourly')} <> 0) AS hourly_rate_inr,
           arg_max({_rate('s.raw_rate', 'monthly')}, r.o)
               FILTER (WHERE {_rate('s.raw_rate', 'monthly')} <> 0) AS monthly_rate_inr,
           arg_max(lower({_strip('s.raw_status')}), r.o) FILTER (WHERE s.raw_status <> '') AS status
    FROM resolved r JOIN stage_gig s USING (source_system, source_file, line_number)
    GROUP BY r.person_id
),
prof_contacts AS (
    SELECT r.person_id, arg_max({_verified('s.raw_verified')}, r.o) AS is_verified,
           arg_max({_integer('s.raw_projects_completed')}, r.o)
               FILTER (WHERE {_integer('s.raw_projects_completed')} IS NOT NULL)
               AS projects_completed
    FROM resolved r JOIN stage_contacts s USING (source_system, source_file, line_number)
    GROUP BY r.person_id
),
profiles AS (
    SELECT p.person_id, a.experience_years, a.expected_ctc_lpa, g.hourly_rate_inr,
           g.monthly_rate_inr, g.status, c.is_verified, c.projects_completed
    FROM persons p LEFT JOIN prof_naukri a USING (person_id)
         LEFT JOIN prof_gig g USING (person_id) LEFT JOIN prof_contacts c USING (person_id)
)"""

CANDIDATE_PROFILES = f"{_WITH_RESOLVED},{_PROFILES}\nSELECT * FROM profiles"

ENTITY_CONFLICTS = f"""{_WITH_RESOLVED}
SELECT r.person_id,
       CASE r.rank WHEN 2 THEN 'email' ELSE 'phone' END AS attribute_name,
       'naukri' AS source_system_1,
       CASE r.rank WHEN 2 THEN cand.primary_email ELSE cand.primary_phone END AS source_1_value,
       r.source_system AS source_system_2,
       CASE r.rank WHEN 2 THEN r.e ELSE r.p END AS source_2_value,
       'SEPARATE_ENTITIES_RETAINED' AS resolution_strategy
FROM resolved r
JOIN resolved cr ON cr.o = r.cand_o
JOIN persons cand ON cand.person_id = cr.person_id
WHERE r.match_rule_applied = 'RULE_3A_CONFLICT_SEPARATE_PROFILE'"""

MATCH_RULE_COUNTS = f"""{_WITH_RESOLVED}
SELECT source_system, match_rule_applied, count(*) AS records,
       count(DISTINCT person_id) AS persons
FROM resolved GROUP BY source_system, match_rule_applied"""

LINEAGE_TRACE = f"""{_WITH_RESOLVED}
SELECT r.person_id, p.canonical_name, r.source_system, r.source_file, r.line_number,
       r.match_rule_applied, r.raw_line_content,
       CAST(count(DISTINCT r.source_system) OVER (PARTITION BY r.person_id) AS INTEGER)
           AS sources_of_person
FROM resolved r JOIN persons p USING (person_id)"""

PERSON_ROOT_KEYS = f"""{_WITH_RESOLVED}
SELECT r.person_id, root.source_system AS root_source_system, root.source_file AS root_file,
       root.line_number AS root_line_number, count(*) AS records
FROM resolved r JOIN records root ON root.o = r.root_o
GROUP BY r.person_id, root.source_system, root.source_file, root.line_number"""

SOURCE_COVERAGE = f"""{_WITH_RESOLVED}
SELECT CAST(n AS INTEGER) AS sources, count(*) AS persons
FROM (SELECT person_id, count(DISTINCT source_system) AS n FROM resolved GROUP BY person_id)
GROUP BY n"""

PRIMARY_BACKFILL = f"""{_WITH_RESOLVED},
firsts AS (
    SELECT person_id, arg_min(e, o) FILTER (WHERE e <> '') AS any_email,
           arg_min(p, o) FILTER (WHERE p <> '') AS any_phone
    FROM resolved GROUP BY person_id
)
SELECT person_id,
       CASE WHEN primary_email <> '' THEN primary_email ELSE coalesce(any_email, '') END
           AS primary_email,
       CASE WHEN primary_phone <> '' THEN primary_phone ELSE coalesce(any_phone, '') END
           AS primary_phone,
       primary_email = '' AND any_email IS NOT NULL AS email_filled,
       primary_phone = '' AND any_phone IS NOT NULL AS phone_filled
FROM persons JOIN firsts USING (person_id)"""

_RAW_CELLS = """
cells AS (
    SELECT source_system, column_name, value FROM (
        SELECT source_system, raw_candidate_name, raw_email, raw_phone, raw_current_city,
               raw_total_experience, raw_expected_ctc, raw_application_date, raw_skills
        FROM stage_naukri) UNPIVOT (value FOR column_name IN (
            raw_candidate_name, raw_email, raw_phone, raw_current_city, raw_total_experience,
            raw_expected_ctc, raw_application_date, raw_skills))
    UNION ALL
    SELECT source_system, column_name, value FROM (
        SELECT source_system, raw_email_id, raw_worker_name, raw_rate, raw_location,
               raw_status, raw_skill_tags FROM stage_gig) UNPIVOT (value FOR column_name IN (
            raw_email_id, raw_worker_name, raw_rate, raw_location, raw_status, raw_skill_tags))
    UNION ALL
    SELECT source_system, column_name, value FROM (
        SELECT source_system, raw_name, raw_phone_number, raw_city, raw_verified,
               raw_projects_completed FROM stage_contacts) UNPIVOT (value FOR column_name IN (
            raw_name, raw_phone_number, raw_city, raw_verified, raw_projects_completed))
)"""

COLUMN_COMPLETENESS = f"""{_WITH_STAGED},{_RAW_CELLS},
counted AS (
    SELECT source_system, column_name, count(*) AS cells,
           count(*) FILTER (WHERE value = '') AS empty,
           count(*) FILTER (WHERE value <> '' AND {_strip('value')} = '') AS blank
    FROM cells GROUP BY source_system, column_name
)
SELECT *, cells - empty - blank AS filled, (cells - empty - blank) / cells AS filled_ratio
FROM counted"""

DUPLICATE_IDENTIFIERS = f"""{_WITH_STAGED},
ids AS (
    SELECT source_system, 'email' AS id_kind, {_email('raw_email')} AS id_value,
           source_file, line_number FROM stage_naukri
    UNION ALL SELECT source_system, 'email', {_email('raw_email_id')}, source_file, line_number
    FROM stage_gig
    UNION ALL SELECT source_system, 'phone', {_phone('raw_phone')}, source_file, line_number
    FROM stage_naukri
    UNION ALL SELECT source_system, 'phone', {_phone('raw_phone_number')}, source_file,
           line_number FROM stage_contacts
)
SELECT source_system, id_kind, id_value, count(*) AS records,
       count(DISTINCT source_file) AS files,
       list(line_number ORDER BY source_file, line_number) AS lines
FROM ids WHERE id_value <> '' GROUP BY source_system, id_kind, id_value HAVING count(*) > 1"""

EXACT_DUPLICATE_RECORDS = f"""{_WITH_STAGED},
staged AS (
    SELECT source_system, source_file, line_number, raw_line_content FROM stage_naukri
    UNION ALL SELECT source_system, source_file, line_number, raw_line_content FROM stage_gig
    UNION ALL SELECT source_system, source_file, line_number, raw_line_content FROM stage_contacts
)
SELECT source_system, raw_line_content, count(*) AS copies,
       min(struct_pack(f := source_file, l := line_number)).f AS first_file,
       min(struct_pack(f := source_file, l := line_number)).l AS first_line
FROM staged GROUP BY source_system, raw_line_content HAVING count(*) > 1"""


def _mask(x: str) -> str:
    return f"regexp_replace(regexp_replace({_strip(x)}, '[0-9]', '9', 'g'), '\\p{{L}}', 'a', 'g')"


FORMAT_HISTOGRAM = f"""{_WITH_STAGED},
vals AS (
    SELECT source_system, 'phone' AS field, raw_phone AS v FROM stage_naukri
    UNION ALL SELECT source_system, 'date', raw_application_date FROM stage_naukri
    UNION ALL SELECT source_system, 'ctc', raw_expected_ctc FROM stage_naukri
    UNION ALL SELECT source_system, 'rate', raw_rate FROM stage_gig
    UNION ALL SELECT source_system, 'phone', raw_phone_number FROM stage_contacts
)
SELECT source_system, field, {_mask('v')} AS pattern, count(*) AS "values", min(v) AS example
FROM vals GROUP BY ALL"""

KEY_OVERLAP = f"""{_WITH_RESOLVED},
e1 AS (SELECT DISTINCT e FROM records WHERE rank = 1 AND e <> ''),
e2 AS (SELECT DISTINCT e FROM records WHERE rank = 2 AND e <> ''),
p1 AS (SELECT DISTINCT p FROM records WHERE rank = 1 AND p <> ''),
p3 AS (SELECT DISTINCT p FROM records WHERE rank = 3 AND p <> ''),
n AS (SELECT DISTINCT rank, kn FROM records WHERE kn <> '')
SELECT 'emails_naukri' AS measure, (SELECT count(*) FROM e1) AS count
UNION ALL SELECT 'emails_gig_workers', (SELECT count(*) FROM e2)
UNION ALL SELECT 'emails_shared', (SELECT count(*) FROM e1 JOIN e2 USING (e))
UNION ALL SELECT 'phones_naukri', (SELECT count(*) FROM p1)
UNION ALL SELECT 'phones_cbnexus', (SELECT count(*) FROM p3)
UNION ALL SELECT 'phones_shared', (SELECT count(*) FROM p1 JOIN p3 USING (p))
UNION ALL SELECT 'names_naukri', (SELECT count(*) FROM n WHERE rank = 1)
UNION ALL SELECT 'names_gig_workers', (SELECT count(*) FROM n WHERE rank = 2)
UNION ALL SELECT 'names_cbnexus', (SELECT count(*) FROM n WHERE rank = 3)
UNION ALL SELECT 'names_in_all_three',
    (SELECT count(*) FROM (SELECT kn FROM n GROUP BY kn HAVING count(*) = 3))"""

SHARED_PHONE_PERSONS = f"""{_WITH_RESOLVED},
phones AS (
    SELECT person_id, p AS phone_number, arg_min(rank = 1, o) AS is_primary
    FROM resolved WHERE p <> '' GROUP BY person_id, p
)
SELECT phone_number, count(*) AS persons, list(person_id ORDER BY person_id) AS person_ids,
       count(*) FILTER (WHERE is_primary) AS primary_for
FROM phones GROUP BY phone_number HAVING count(*) > 1"""

SOURCE_RECONCILIATION = f"""WITH {CLASSIFIED_LINES},
per_file AS (
    SELECT source_system, file_name, count(*) AS physical_lines,
           count(*) FILTER (WHERE line_no = 1) AS header_lines
    FROM cur GROUP BY source_system, file_name
),
per_issue AS (
    SELECT source_system, source_file AS file_name,
           count(*) FILTER (WHERE issue_type IN ('BLANK_ROW', 'DUPLICATE_HEADER')) AS dropped_lines,
           count(*) FILTER (WHERE issue_type = 'COLUMN_SHIFT') AS repaired_lines,
           count(*) FILTER (WHERE issue_type IS NULL OR issue_type = 'COLUMN_SHIFT')
               AS staged_records
    FROM classified GROUP BY source_system, source_file
)
SELECT f.source_system, f.file_name, f.physical_lines, f.header_lines,
       coalesce(i.dropped_lines, 0) AS dropped_lines,
       coalesce(i.repaired_lines, 0) AS repaired_lines,
       coalesce(i.staged_records, 0) AS staged_records,
       f.physical_lines - f.header_lines - coalesce(i.dropped_lines, 0)
           = coalesce(i.staged_records, 0) AS balanced
FROM per_file f LEFT JOIN per_issue i USING (source_system, file_name)"""

DELIVERY_HISTORY = """WITH lines AS (
    SELECT DISTINCT 'naukri' AS source_system, file_name, line_no, line, landed_at
    FROM applicant_lines
    UNION ALL SELECT DISTINCT 'gig_workers', file_name, line_no, line, landed_at FROM gig_lines
    UNION ALL SELECT DISTINCT 'cbnexus', file_name, line_no, line, landed_at FROM contact_lines
)
SELECT source_system, file_name, line_no, count(DISTINCT landed_at) AS deliveries,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT line) AS versions, count(DISTINCT line) > 1 AS changed,
       arg_max(line, landed_at) AS current_line
FROM lines GROUP BY source_system, file_name, line_no HAVING count(DISTINCT landed_at) > 1"""

LOAD_SUMMARY = f"""{_WITH_RESOLVED},{_QUARANTINE},
src AS (SELECT * FROM (VALUES ('naukri'), ('gig_workers'), ('cbnexus')) t(source_system)),
lines_n AS (SELECT source_system, count(*) AS current_lines FROM cur GROUP BY source_system),
q_n AS (SELECT source_system, count(*) AS quarantined FROM quarantine GROUP BY source_system),
r_n AS (
    SELECT source_system, count(*) AS mappings,
           count(*) FILTER (WHERE match_rule_applied IN
               ('INITIAL_RECORD', 'RULE_3A_CONFLICT_SEPARATE_PROFILE')) AS persons_created,
           count(*) FILTER (WHERE match_rule_applied = 'RULE_3A_CONFLICT_SEPARATE_PROFILE')
               AS conflicts
    FROM resolved GROUP BY source_system
)
SELECT source_system, coalesce(current_lines, 0) AS current_lines,
       coalesce(mappings, 0) AS staged_records, coalesce(quarantined, 0) AS quarantined,
       coalesce(persons_created, 0) AS persons_created, coalesce(mappings, 0) AS mappings,
       coalesce(conflicts, 0) AS conflicts
FROM src LEFT JOIN lines_n USING (source_system) LEFT JOIN q_n USING (source_system)
     LEFT JOIN r_n USING (source_system)"""


# Model replies: fence removed, JSON object test, category and confidence
# checks, the person of the record each reply was made for, and the reason a
# reply cannot be used (null for usable replies).
_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')"
_REPLIES = f"""
reply_text AS (
    SELECT r.*, {_strip("coalesce(body, '')")} AS b0 FROM classifier_replies r
),
unfenced AS (
    SELECT *, CASE WHEN regexp_matches(b0, '(?s)^```(?:json)?{_WS}*(.*?){_WS}*```$')
                   THEN regexp_extract(b0, '(?s)^```(?:json)?{_WS}*(.*?){_WS}*```$', 1)
                   ELSE b0 END AS u
    FROM reply_text
),
objects AS (
    SELECT *, CASE WHEN json_valid(u) AND json_type(u) = 'OBJECT' THEN u END AS obj
    FROM unfenced
),
judged AS (
    SELECT *, obj IS NOT NULL AS is_object,
           lower({_strip("(obj ->> 'category')")}) AS category,
           CASE WHEN json_type(obj, '$.confidence') IN {_NUMBER_TYPES}
                    THEN TRY_CAST(obj ->> 'confidence' AS DOUBLE)
                WHEN json_type(obj, '$.confidence') = 'VARCHAR'
                     AND regexp_full_match(obj ->> 'confidence', '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                    THEN TRY_CAST(obj ->> 'confidence' AS DOUBLE) END AS confidence,
           obj ->> 'reason' AS reason
    FROM objects
),
mapped_replies AS (
    SELECT j.*, r.person_id,
        CASE WHEN r.person_id IS NULL THEN 'unknown_record'
             WHEN body IS NULL OR b0 = '' THEN 'empty'
             WHEN NOT is_object THEN 'not_json'
             WHEN coalesce(category NOT IN ('automation-heavy', 'web-dev', 'data', 'backend',
                                            'ai-ml', 'full-stack', 'other'), true)
                 THEN 'bad_category'
             WHEN NOT coalesce(confidence BETWEEN 0 AND 1, false) THEN 'bad_confidence'
        END AS reason_code
    FROM judged j LEFT JOIN resolved r ON r.source_system = j.source_system
         AND r.source_file = j.file_name AND r.line_number = j.line_no
),
classifications AS (
    SELECT person_id, category, confidence, reason, model FROM mapped_replies
    WHERE reason_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY replied_at DESC, reply_id DESC) = 1
)"""

_WITH_REPLIES = f"{_WITH_RESOLVED},{_REPLIES}"

CLASSIFICATION_UPSERT = f"{_WITH_REPLIES}\nSELECT * FROM classifications"

REJECTED_REPLIES = (f"{_WITH_REPLIES}\nSELECT reply_id, source_system, file_name, line_no, "
                    "reason_code AS reason FROM mapped_replies WHERE reason_code IS NOT NULL")

CATEGORY_SUMMARY = (f"{_WITH_REPLIES}\nSELECT category, model, count(*) AS persons, "
                    "avg(confidence) AS mean_confidence FROM classifications "
                    "GROUP BY category, model")

PENDING_WORKLIST = f"""{_WITH_REPLIES},{_SKILL_ROWS}
SELECT p.person_id, p.canonical_name,
       coalesce((SELECT string_agg(DISTINCT s.skill_name, ', ' ORDER BY s.skill_name)
                 FROM skill_rows s WHERE s.person_id = p.person_id), '') AS skills
FROM persons p WHERE p.person_id NOT IN (SELECT person_id FROM classifications)"""

IDENTITY_LOOKUP = f"""{_WITH_RESOLVED},
uploads AS (
    SELECT upload_id, {_strip("coalesce(entered_name, '')")} = '' AS no_name,
           {_phone('entered_phone')} AS phone
    FROM audio_uploads
),
listed AS (
    SELECT p AS phone, count(DISTINCT person_id) AS n, min(person_id) AS pid
    FROM resolved WHERE p <> '' GROUP BY p
),
primaries AS (
    SELECT primary_phone AS phone, count(*) AS n, min(person_id) AS pid
    FROM persons WHERE primary_phone <> '' GROUP BY primary_phone
),
counted AS (
    SELECT u.*, CASE WHEN l.n IS NOT NULL THEN l.n ELSE coalesce(pr.n, 0) END AS n,
           CASE WHEN l.n IS NOT NULL THEN l.pid ELSE pr.pid END AS pid
    FROM uploads u LEFT JOIN listed l ON l.phone = u.phone
         LEFT JOIN primaries pr ON pr.phone = u.phone
)
SELECT upload_id, phone,
       CASE WHEN no_name THEN 'empty_name' WHEN phone = '' THEN 'invalid_phone'
            WHEN n = 0 THEN 'not_found' WHEN n = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       CAST(CASE WHEN no_name OR phone = '' THEN 0 ELSE n END AS INTEGER) AS candidates,
       CASE WHEN NOT no_name AND phone <> '' AND n = 1 THEN pid END AS person_id
FROM counted"""

INCREMENTAL_INGEST_STREAM = f"""WITH {CLASSIFIED_LINES}
SELECT source_system, source_file, line_number, raw_line_content, landed_at
FROM classified WHERE issue_type IS NULL OR issue_type = 'COLUMN_SHIFT'"""

_CUTOFF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def _staged_common(name: str, landed: str) -> str:
    """Staged rows (common columns) built only from lines landed as ``landed`` says."""
    body = CLASSIFIED_LINES.replace("\nlines AS (", f"\nlines_{name} AS (")
    for t in ("applicant_lines", "gig_lines", "contact_lines"):
        body = body.replace(f"FROM {t}", f"FROM {t} WHERE landed_at {landed}")
    for cte in ("cur", "parsed", "classified"):
        body = body.replace(f"\n{cte} AS (", f"\n{cte}_{name} AS (")
    body = (body.replace("FROM lines GROUP", f"FROM lines_{name} GROUP")
            .replace("FROM cur WHERE", f"FROM cur_{name} WHERE")
            .replace("FROM parsed\n", f"FROM parsed_{name}\n"))
    return (f"{body},\nstaged_{name} AS (SELECT source_system, source_file, line_number, "
            f"raw_line_content FROM classified_{name} "
            "WHERE issue_type IS NULL OR issue_type = 'COLUMN_SHIFT')")


STAGING_UPSERT_DELTA = f"""WITH {_staged_common('old', '< ' + _CUTOFF)},
{_staged_common('new', '>= ' + _CUTOFF)}
SELECT n.source_system, n.source_file, n.line_number,
       CASE WHEN o.line_number IS NULL THEN 'insert'
            WHEN o.raw_line_content <> n.raw_line_content THEN 'update'
            ELSE 'unchanged' END AS action,
       o.raw_line_content AS old_content, n.raw_line_content AS new_content
FROM staged_new n LEFT JOIN staged_old o USING (source_system, source_file, line_number)"""

LOAD_AND_RESOLVE = f"""{_WITH_RESOLVED},{_QUARANTINE}
SELECT (SELECT count(*) FROM resolved) AS total_raw_records,
       (SELECT count(*) FROM quarantine) AS quarantined_records,
       (SELECT count(*) FROM persons) AS total_canonical_persons,
       (SELECT count(*) FROM resolved) AS total_source_mappings,
       (SELECT count(*) FROM resolved
        WHERE match_rule_applied = 'RULE_3A_CONFLICT_SEPARATE_PROFILE') AS total_conflicts"""


_CHAIN_NAMES = ["lines", "cur", "parsed", "classified", "stage_naukri", "stage_gig",
                "stage_contacts", "records", "first_email", "first_phone", "tiered",
                "first_key", "edges", "parents", "walk", "roots", "person_ids", "resolved",
                "persons", "prof_naukri", "prof_gig", "prof_contacts", "profiles"]


def _run(name: str, landed: str) -> str:
    """The staging, resolution and profile expressions over the lines landed as
    ``landed`` says, with every expression name suffixed by ``name``."""
    text = f"{CLASSIFIED_LINES},{_STAGED},{_RESOLVED},{_PROFILES}"
    for t in ("applicant_lines", "gig_lines", "contact_lines"):
        text = text.replace(f"FROM {t}", f"FROM {t} WHERE landed_at {landed}")
    return re.sub(r"\b(" + "|".join(_CHAIN_NAMES) + r")\b", rf"\1_{name}", text)


def _root_keyed(name: str) -> str:
    return f"""
keyed_{name} AS (
    SELECT r.source_system, r.source_file, r.line_number, r.match_rule_applied, r.person_id,
           root.source_system || '|' || root.source_file || '|' || CAST(root.line_number AS VARCHAR)
               AS root_key
    FROM resolved_{name} r JOIN records_{name} root ON root.o = r.root_o
)"""


_TWO_RUNS = (f"WITH RECURSIVE {_run('a', '< ' + _CUTOFF)},{_run('b', 'IS NOT NULL')},"
             f"{_root_keyed('a')},{_root_keyed('b')}")

REASSIGNED_RECORDS = f"""{_TWO_RUNS}
SELECT b.source_system, b.source_file, b.line_number AS source_line_number,
       a.root_key AS old_root, b.root_key AS new_root,
       a.match_rule_applied AS old_rule, b.match_rule_applied AS new_rule
FROM keyed_a a JOIN keyed_b b USING (source_system, source_file, line_number)
WHERE a.root_key <> b.root_key OR a.match_rule_applied <> b.match_rule_applied"""

PROFILE_UPSERT_DELTA = f"""{_TWO_RUNS},
prof_a AS (SELECT DISTINCT k.root_key, p.* EXCLUDE (person_id)
           FROM profiles_a p JOIN keyed_a k USING (person_id)),
prof_b AS (SELECT DISTINCT k.root_key, p.* EXCLUDE (person_id)
           FROM profiles_b p JOIN keyed_b k USING (person_id))
SELECT b.root_key,
       CASE WHEN a.root_key IS NULL THEN 'insert' ELSE 'update' END AS action,
       b.experience_years, b.expected_ctc_lpa, b.hourly_rate_inr, b.monthly_rate_inr,
       b.status, b.is_verified, b.projects_completed
FROM prof_b b LEFT JOIN prof_a a USING (root_key)
WHERE a.root_key IS NULL
   OR a.experience_years IS DISTINCT FROM b.experience_years
   OR a.expected_ctc_lpa IS DISTINCT FROM b.expected_ctc_lpa
   OR a.hourly_rate_inr IS DISTINCT FROM b.hourly_rate_inr
   OR a.monthly_rate_inr IS DISTINCT FROM b.monthly_rate_inr
   OR a.status IS DISTINCT FROM b.status
   OR a.is_verified IS DISTINCT FROM b.is_verified
   OR a.projects_completed IS DISTINCT FROM b.projects_completed"""


def _select_of(statement: str, prefix: str) -> str:
    """The final SELECT of a statement built as prefix + SELECT."""
    assert statement.startswith(prefix)
    return statement[len(prefix):]


# Every table written by a whole load, with its key columns.
_WRITTEN = f"""{_WITH_RESOLVED},{_QUARANTINE},{_PROFILES},{_SKILL_ROWS},
emails AS ({_select_of(PERSON_EMAILS, _WITH_RESOLVED)}),
phones AS ({_select_of(PERSON_PHONES, _WITH_RESOLVED)}),
skills AS (SELECT DISTINCT person_id, skill_name, source_system FROM skill_rows),
conflicts AS ({_select_of(ENTITY_CONFLICTS, _WITH_RESOLVED)}),
table_counts AS (
    SELECT 1 AS pos, 'raw_source1_naukri' AS table_name, count(*) AS n_rows,
           count(DISTINCT (source_system, source_file, line_number)) AS n_keys FROM stage_naukri
    UNION ALL SELECT 2, 'raw_source2_gig_workers', count(*),
           count(DISTINCT (source_system, source_file, line_number)) FROM stage_gig
    UNION ALL SELECT 3, 'raw_source3_cbnexus', count(*),
           count(DISTINCT (source_system, source_file, line_number)) FROM stage_contacts
    UNION ALL SELECT 4, 'ingestion_quarantine_log', count(*),
           count(DISTINCT (source_system, file_name, line_number, issue_type)) FROM quarantine
    UNION ALL SELECT 5, 'persons', count(*), count(DISTINCT person_id) FROM persons
    UNION ALL SELECT 6, 'person_source_mappings', count(*),
           count(DISTINCT (source_system, source_file, line_number)) FROM resolved
    UNION ALL SELECT 7, 'person_emails', count(*),
           count(DISTINCT (person_id, email_address)) FROM emails
    UNION ALL SELECT 8, 'person_phones', count(*),
           count(DISTINCT (person_id, phone_number)) FROM phones
    UNION ALL SELECT 9, 'candidate_skills', count(*),
           count(DISTINCT (person_id, skill_name, source_system)) FROM skills
    UNION ALL SELECT 10, 'candidate_profiles', count(*), count(DISTINCT person_id) FROM profiles
    UNION ALL SELECT 11, 'entity_conflicts', count(*),
           count(DISTINCT (person_id, attribute_name, source_system_1, source_system_2))
           FROM conflicts
)"""

RERUN_STABILITY = (f"{_WRITTEN}\nSELECT table_name, n_rows AS rows_first, n_rows AS rows_second, "
                   "true AS identical FROM table_counts")

POST_LOAD_VERIFICATION = f"""{_WRITTEN}
SELECT table_name, 'rows' AS check_name, n_rows AS value FROM table_counts
UNION ALL SELECT table_name, 'distinct_keys', n_keys FROM table_counts
UNION ALL SELECT 'persons', 'empty_email', count(*) FILTER (WHERE primary_email = '') FROM persons
UNION ALL SELECT 'persons', 'empty_phone', count(*) FILTER (WHERE primary_phone = '') FROM persons
UNION ALL SELECT 'persons', 'empty_name', count(*) FILTER (WHERE canonical_name = '') FROM persons
UNION ALL SELECT 'persons', 'min_person_id', min(person_id) FROM persons
UNION ALL SELECT 'persons', 'max_person_id', max(person_id) FROM persons
UNION ALL SELECT 'person_source_mappings', 'unknown_rule', count(*) FILTER (
    WHERE match_rule_applied NOT IN ('RULE_1A_EXACT_EMAIL', 'RULE_1B_EXACT_PHONE',
        'RULE_2_NAME_CITY', 'RULE_3A_CONFLICT_SEPARATE_PROFILE', 'INITIAL_RECORD'))
    FROM resolved
UNION ALL SELECT 'person_source_mappings', 'unknown_confidence', count(*) FILTER (
    WHERE match_confidence NOT IN ('HIGH_CONFIDENCE', 'MEDIUM_CONFIDENCE', 'MANUAL_REVIEW'))
    FROM resolved
UNION ALL SELECT 'candidate_profiles', 'null_status', count(*) FILTER (WHERE status IS NULL)
    FROM profiles
UNION ALL SELECT 'candidate_profiles', 'null_verified', count(*) FILTER (
    WHERE is_verified IS NULL) FROM profiles"""

# Key uniqueness and person references of the written tables; a correct load
# has no violation, so the statement returns no rows. (It counts duplicate keys
# as surplus rows per table, a coarser number than the rows of the offending
# key groups; both are zero exactly when the keys are unique.)
CONSTRAINT_VIOLATIONS = f"""{_WRITTEN},
person_refs AS (
    SELECT 'person_source_mappings' AS table_name, person_id FROM resolved
    UNION ALL SELECT 'person_emails', person_id FROM emails
    UNION ALL SELECT 'person_phones', person_id FROM phones
    UNION ALL SELECT 'candidate_skills', person_id FROM skills
    UNION ALL SELECT 'candidate_profiles', person_id FROM profiles
    UNION ALL SELECT 'entity_conflicts', person_id FROM conflicts
),
found AS (
    SELECT table_name, 'unique' AS "constraint", n_rows - n_keys AS violations
    FROM table_counts
    UNION ALL SELECT table_name, 'foreign_key', count(*) FILTER (
        WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM persons))
    FROM person_refs GROUP BY table_name
)
SELECT table_name, "constraint", 'person_id' AS column_list, violations FROM found
WHERE violations > 0"""

# Query name -> statement, for the queries whose rows are fully stated above.
STATEMENTS = {
    "stage_applicants": STAGE_APPLICANTS,
    "stage_gig_workers": STAGE_GIG_WORKERS,
    "stage_contacts": STAGE_CONTACTS,
    "quarantine_log": QUARANTINE_LOG,
    "issue_counts": ISSUE_COUNTS,
    "norm_name": NORM_NAME,
    "norm_email": NORM_EMAIL,
    "norm_phone": NORM_PHONE,
    "norm_city": NORM_CITY,
    "norm_date": NORM_DATE,
    "norm_ctc": NORM_CTC,
    "norm_rate": NORM_RATE,
    "norm_verified": NORM_VERIFIED,
    "norm_skills": NORM_SKILLS,
    "norm_status": NORM_STATUS,
    "parse_experience": PARSE_EXPERIENCE,
    "parse_projects": PARSE_PROJECTS,
    "match_edges": MATCH_EDGES,
    "person_source_mappings": PERSON_SOURCE_MAPPINGS,
    "persons": PERSONS,
    "person_emails": PERSON_EMAILS,
    "person_phones": PERSON_PHONES,
    "candidate_skills": CANDIDATE_SKILLS,
    "candidate_profiles": CANDIDATE_PROFILES,
    "entity_conflicts": ENTITY_CONFLICTS,
    "match_rule_counts": MATCH_RULE_COUNTS,
    "lineage_trace": LINEAGE_TRACE,
    "person_root_keys": PERSON_ROOT_KEYS,
    "source_coverage": SOURCE_COVERAGE,
    "primary_backfill": PRIMARY_BACKFILL,
    "column_completeness": COLUMN_COMPLETENESS,
    "duplicate_identifiers": DUPLICATE_IDENTIFIERS,
    "exact_duplicate_records": EXACT_DUPLICATE_RECORDS,
    "format_histogram": FORMAT_HISTOGRAM,
    "key_overlap": KEY_OVERLAP,
    "shared_phone_persons": SHARED_PHONE_PERSONS,
    "source_reconciliation": SOURCE_RECONCILIATION,
    "delivery_history": DELIVERY_HISTORY,
    "load_summary": LOAD_SUMMARY,
    "classification_upsert": CLASSIFICATION_UPSERT,
    "classification_stream": CLASSIFICATION_UPSERT,
    "rejected_replies": REJECTED_REPLIES,
    "category_summary": CATEGORY_SUMMARY,
    "pending_worklist": PENDING_WORKLIST,
    "identity_lookup": IDENTITY_LOOKUP,
    "lookup_stream": IDENTITY_LOOKUP,
    "incremental_ingest_stream": INCREMENTAL_INGEST_STREAM,
    "incremental_resolve": PERSON_SOURCE_MAPPINGS,
    "staging_upsert_delta": STAGING_UPSERT_DELTA,
    "load_and_resolve": LOAD_AND_RESOLVE,
    "reassigned_records": REASSIGNED_RECORDS,
    "profile_upsert_delta": PROFILE_UPSERT_DELTA,
    "post_load_verification": POST_LOAD_VERIFICATION,
    "rerun_stability": RERUN_STABILITY,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
}
