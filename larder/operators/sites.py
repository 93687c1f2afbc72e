"""The site master: one row per school from the register and enrolment files.

Register rows are left-joined to enrolment rows flagged exactly 'N' by
trimmed name, so a school without a kept enrolment row stays with 0
students. Raw school kinds map to three types; other kinds are dropped.
Namesakes collapse into the first row in register file order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from larder import schemas
from larder.functions import map_school_type, parse_whole_number, strip_text
from larder.functions import sql_text as _q
from larder.operators.common import (
    assign_dense_ids, next_id, reason_counts, require_columns, require_rows, stack_counts,
)

REGISTER_COLUMNS = ("src_file", "line_no", "school_name", "school_kind", "region")
ENROLMENT_COLUMNS = ("src_file", "line_no", "school_name", "student_total", "excluded")
SITE_COLUMNS = ("school_name", "region", "student_cnt", "school_type")
AUDIT_CHECKS = ("enrolment_excluded", "no_enrolment", "unmapped_kind", "duplicate_name", "kept")


def _kept_enrolment(enrolment: DataFrame) -> DataFrame:
    return enrolment.filter(F.col("excluded") == "N").select(
        strip_text("school_name").alias("_e_name"),
        parse_whole_number("student_total").alias("_students"),
        F.col("src_file").alias("_e_file"), F.col("line_no").alias("_e_line"))


def joined_sites(register: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Every register row joined to every kept enrolment row of its name."""
    require_columns(register, REGISTER_COLUMNS, "school register")
    require_columns(enrolment, ENROLMENT_COLUMNS, "enrolment")
    reg = register.select(strip_text("school_name").alias("school_name"), "school_kind", "region",
                          F.col("src_file").alias("_r_file"), F.col("line_no").alias("_r_line"))
    kept = _kept_enrolment(enrolment)
    joined = reg.join(kept, reg.school_name == kept._e_name, "left")
    return joined.select("*", map_school_type("school_kind").alias("school_type"),
                         F.coalesce("_students", F.lit(0)).alias("student_cnt"))


def build_site_master(register: DataFrame, enrolment: DataFrame, with_position: bool = False,
                      check_nonempty: bool = True) -> DataFrame:
    """One row per school name: region, student count and school type.

    The kept row is the first by register file order, then enrolment file
    order. With ``with_position`` the register position (src_file,
    line_no) is returned too.
    """
    if check_nonempty:
        require_rows(register, "site master: empty school register")
    mapped = joined_sites(register, enrolment).filter(F.col("school_type").isNotNull())
    order = F.struct("_r_file", "_r_line", "_e_file", "_e_line")
    first = mapped.groupBy("school_name").agg(
        F.min_by(F.struct("region", "student_cnt", "school_type", "_r_file", "_r_line"), order).alias("_f"))
    cols = [F.col("_f.region").alias("region"), F.col("_f.student_cnt").cast("int").alias("student_cnt"),
            F.col("_f.school_type").alias("school_type")]
    if with_position:
        cols += [F.col("_f._r_file").alias("src_file"), F.col("_f._r_line").alias("line_no")]
    return first.select("school_name", *cols)


def site_master_preview(sites_with_position: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows in register file order, numbered, with the total count."""
    total = sites_with_position.select(F.count(F.lit(1))).scalar()
    head = sites_with_position.orderBy("src_file", "line_no").limit(rows)
    numbered = head.select("*", F.row_number().over(Window.orderBy("src_file", "line_no")).alias("position"))
    return numbered.select(F.col("position").cast("int").alias("position"), *SITE_COLUMNS,
                           total.cast("long").alias("total_schools"))


def site_master_audit(register: DataFrame, enrolment: DataFrame) -> DataFrame:
    """What the build excludes, defaults or drops, by check, with unmapped kinds."""
    excluded = stack_counts(enrolment, {
        "enrolment_excluded": F.count_if(~F.coalesce(F.col("excluded") == "N", F.lit(False)))})
    joined = joined_sites(register, enrolment)
    # A register row has no enrolment when its left join found nothing; that
    # row is unique to it, so counting unmatched joined rows counts them.
    stage = stack_counts(joined, {
        "no_enrolment": F.count_if(F.col("_e_name").isNull()),
        "unmapped_kind": F.count_if(F.col("school_type").isNull()),
        "duplicate_name": F.count_if(F.col("school_type").isNotNull()),
    })
    names = stack_counts(joined.filter(F.col("school_type").isNotNull()).select("school_name").distinct(), {
        "duplicate_name": -F.count(F.lit(1)),
        "kept": F.count(F.lit(1)),
    })
    counts = reason_counts([excluded, stage, names], AUDIT_CHECKS)
    # The distinct unmapped kinds, as one sorted array (a scalar subquery).
    kinds = (joined.filter(F.col("school_type").isNull() & F.col("school_kind").isNotNull())
                   .select("school_kind").distinct()
                   .agg(F.array_sort(F.collect_list("school_kind"))).scalar())
    empty = F.array().cast("array<string>")
    return counts.select(F.col("reason").alias("check"), "rows",
                         F.when(F.col("reason") == "unmapped_kind", F.coalesce(kinds, empty))
                          .otherwise(empty).alias("unmapped_kinds"))


def site_master_diff(sites: DataFrame, schools: DataFrame) -> DataFrame:
    """Built site master against stored schools: new, gone, changed, same."""
    built = sites.select("school_name", *[F.col(c).alias(f"new_{c}") for c in SITE_COLUMNS[1:]],
                         F.lit(True).alias("_built"))
    stored = schools.select("school_name", "school_id", *[F.col(c).alias(f"old_{c}") for c in SITE_COLUMNS[1:]],
                            F.lit(True).alias("_stored"))
    both = built.join(stored, "school_name", "full")
    differs = None
    for c in SITE_COLUMNS[1:]:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_stored").isNull(), F.lit("new"))
               .when(F.col("_built").isNull(), F.lit("gone"))
               .when(differs, F.lit("changed")).otherwise(F.lit("same")))
    return both.select("school_name", "school_id", change.alias("change"),
                       "old_region", "new_region", "old_student_cnt", "new_student_cnt",
                       "old_school_type", "new_school_type")


def new_schools(schools: DataFrame, sites: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Built schools whose exact name is not stored yet, as rows to store.

    They get ids above the current maximum and the load time. A school
    without a name counts as stored once one such school is stored.
    """
    cols = [f.name for f in schemas.SCHOOLS.fields]
    stored = schools.select(F.col("school_name").alias("_stored_name"))
    new = sites.select(*SITE_COLUMNS).join(stored, F.col("school_name").eqNullSafe(F.col("_stored_name")), "left_anti")
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with_ids = assign_dense_ids(new.withColumn("created_at", F.lit(stamp).cast("timestamp")),
                                "school_id", next_id(schools, "school_id"))
    return with_ids.select(*cols)


# Reference SQL (DuckDB) for the site master; tests compare with it.
SITE_CTE = f"""
reg AS (SELECT {_q.trim('school_name')} AS school_name, school_kind, region, src_file AS r_file, line_no AS r_line
        FROM school_info),
enr AS (SELECT {_q.trim('school_name')} AS e_name, {_q.whole_number('student_total')} AS students,
               src_file AS e_file, line_no AS e_line FROM enrolment WHERE excluded = 'N'),
joined AS (SELECT r.*, e.*, {_q.school_type('r.school_kind')} AS school_type,
                  coalesce(e.students, 0)::INTEGER AS student_cnt
           FROM reg r LEFT JOIN enr e ON e.e_name = r.school_name),
built AS (SELECT school_name, region, student_cnt, school_type, r_file, r_line FROM joined
          WHERE school_type IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY school_name ORDER BY r_file, r_line, e_file, e_line) = 1)"""

SITE_MASTER_BUILD_SQL = f"WITH {SITE_CTE} SELECT school_name, region, student_cnt, school_type FROM built"

SITE_MASTER_PREVIEW_SQL = f"""WITH {SITE_CTE}
SELECT row_number() OVER (ORDER BY r_file, r_line)::INTEGER AS position, school_name, region, student_cnt,
       school_type, (SELECT count(*) FROM built) AS total_schools
FROM built ORDER BY r_file, r_line LIMIT 5"""

SITE_MASTER_AUDIT_SQL = f"""WITH {SITE_CTE}
SELECT 'enrolment_excluded' AS "check", (SELECT count(*) FROM enrolment WHERE excluded IS DISTINCT FROM 'N') AS rows,
       []::VARCHAR[] AS unmapped_kinds
UNION ALL SELECT 'no_enrolment', (SELECT count(*) FROM joined WHERE e_name IS NULL), []::VARCHAR[]
UNION ALL SELECT 'unmapped_kind', (SELECT count(*) FROM joined WHERE school_type IS NULL),
          (SELECT coalesce(list_sort(list(DISTINCT school_kind)), []::VARCHAR[]) FROM joined
           WHERE school_type IS NULL AND school_kind IS NOT NULL)
UNION ALL SELECT 'duplicate_name', (SELECT count(*) FROM joined WHERE school_type IS NOT NULL)
                                   - (SELECT count(*) FROM built), []::VARCHAR[]
UNION ALL SELECT 'kept', (SELECT count(*) FROM built), []::VARCHAR[]"""

SITE_MASTER_DIFF_SQL = f"""WITH {SITE_CTE}
SELECT coalesce(b.school_name, s.school_name) AS school_name, s.school_id,
       CASE WHEN s.school_name IS NULL THEN 'new' WHEN b.school_name IS NULL THEN 'gone'
            WHEN s.region IS DISTINCT FROM b.region OR s.student_cnt IS DISTINCT FROM b.student_cnt
              OR s.school_type IS DISTINCT FROM b.school_type THEN 'changed' ELSE 'same' END AS change,
       s.region AS old_region, b.region AS new_region, s.student_cnt AS old_student_cnt,
       b.student_cnt AS new_student_cnt, s.school_type AS old_school_type, b.school_type AS new_school_type
FROM built b FULL JOIN schools s ON s.school_name = b.school_name"""
