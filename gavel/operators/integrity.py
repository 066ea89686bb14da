"""Integrity checks for constraints that Parquet does not enforce.

Each check returns the violating values (never the whole table) and is one aggregate per
constraint; all of them are unioned into one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared keys: (table, key columns, primary key?). Unique non-key columns let NULLs repeat.
DECLARED_KEYS = [
    ("courts", ("court_id",), True),
    ("judges", ("judge_id",), True),
    ("case_types", ("case_type_id",), True),
    ("case_types", ("type_name",), False),
    ("court_holidays", ("holiday_date",), True),
    ("judge_leave", ("judge_id", "leave_date"), True),
    ("lawyers", ("lawyer_id",), True),
    ("lawyers", ("bar_registration_number",), False),
    ("case_lawyers", ("case_id", "lawyer_id", "start_date"), True),
    ("case_register", ("case_id",), True),
    ("case_register", ("case_number",), False),
    ("filing_messages", ("msg_seq",), True),
]

# Declared references: (child table, column, parent table, parent key).
DECLARED_REFERENCES = [
    ("case_register", "case_type_id", "case_types", "case_type_id"),
    ("case_register", "court_id", "courts", "court_id"),
    ("case_register", "parent_case_id", "case_register", "case_id"),
    ("judge_leave", "judge_id", "judges", "judge_id"),
    ("case_lawyers", "case_id", "case_register", "case_id"),
    ("case_lawyers", "lawyer_id", "lawyers", "lawyer_id"),
    ("hearing_log", "case_id", "case_register", "case_id"),
    ("hearing_log", "judge_id", "judges", "judge_id"),
    ("hearing_log", "court_id", "courts", "court_id"),
]

# Columns that must be present besides primary-key columns.
REQUIRED_COLUMNS = [("courts", "court_name"), ("judges", "full_name")]

# Declared maximum text lengths, in characters.
MAX_LENGTHS = [
    ("courts", "court_name", 100), ("courts", "location", 100), ("courts", "specialization", 100),
    ("courts", "level", 50),
    ("judges", "full_name", 100), ("judges", "specialization", 100),
    ("lawyers", "full_name", 100), ("lawyers", "bar_registration_number", 50), ("lawyers", "lawyer_type", 50),
    ("case_types", "type_name", 50),
    ("case_register", "case_number", 50), ("case_register", "status", 50),
    ("hearing_log", "outcome", 100),
    ("court_holidays", "description", 255),
    ("judge_leave", "reason", 255),
]


def _text(c: str, df: DataFrame):
    dtype = dict(df.dtypes)[c]
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def check_unique(tables: dict[str, DataFrame], keys=DECLARED_KEYS) -> DataFrame:
    """table_name, key_name, key_value, dup_count for key values held by more than one row.

    NULLs may repeat in a unique column but not in a primary key, where they show as empty text.
    """
    parts = []
    for table, cols, primary in keys:
        df = tables[table]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        dup = (df.where(F.lit(primary) | present).groupBy(*cols).agg(F.count(F.lit(1)).alias("dup_count"))
               .where(F.col("dup_count") > 1))
        parts.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            F.concat_ws("|", *[_text(c, df) for c in cols]).alias("key_value"), "dup_count"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame], references=DECLARED_REFERENCES) -> DataFrame:
    """child_table, fk_column, value, orphan_rows for non-NULL references matching no parent key."""
    parts = []
    for child, column, parent, key in references:
        refs = (tables[child].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("orphan_rows")))
        keys_ = tables[parent].select(F.col(key).alias("_v"))
        orphans = refs.join(keys_, "_v", "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"),
            F.col("_v").cast("string").alias("value"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def column_rules(keys=DECLARED_KEYS):
    """(table, column, rule, limit) for every required column and length limit."""
    rules = []
    for table, cols, primary in keys:
        if primary:
            rules += [(table, c, "required", None) for c in cols]
    rules += [(t, c, "required", None) for t, c in REQUIRED_COLUMNS]
    rules += [(t, c, "max_length", n) for t, c, n in MAX_LENGTHS]
    seen, out = set(), []
    for r in rules:
        if r[:3] not in seen:
            seen.add(r[:3])
            out.append(r)
    return out


def check_columns(tables: dict[str, DataFrame], rules=None) -> DataFrame:
    """table_name, column_name, rule, violations for every rule broken by at least one row.

    Each table is scanned once: all its rules are conditional counts of one aggregate, which are
    then unpivoted with ``stack``.
    """
    rules = rules or column_rules()
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        mine = [r for r in rules if r[0] == table]
        aggs = []
        for i, (_t, c, rule, limit) in enumerate(mine):
            bad = F.col(c).isNull() if rule == "required" else F.length(F.col(c)) > F.lit(limit)
            aggs.append(F.count_if(bad).alias(f"_r{i}"))
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{c}', '{rule}', _r{i}" for i, (_t, c, rule, _l) in enumerate(mine))
        long = counts.select(F.expr(f"stack({len(mine)}, {stack}) AS (column_name, rule, violations)"))
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "rule",
                                 F.col("violations").cast("long")).where(F.col("violations") > 0))
    return reduce(DataFrame.unionByName, parts)


# SQL statements (DuckDB dialect, tables as views) of the check results, for cross-checking.
def _text_sql(col: str, is_date: bool) -> str:
    return f"strftime({col}, '%Y-%m-%d')" if is_date else f"CAST({col} AS VARCHAR)"


_DATE_COLUMNS = {"holiday_date", "leave_date", "start_date"}


def _check_unique_sql() -> str:
    parts = []
    for table, cols, _primary in DECLARED_KEYS:
        present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        value = " || '|' || ".join(_text_sql(c, c in _DATE_COLUMNS) for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, {value} AS key_value, "
            f"count(*) AS dup_count FROM {table} WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _check_foreign_keys_sql() -> str:
    parts = []
    for child, column, parent, key in DECLARED_REFERENCES:
        parts.append(
            f"SELECT '{child}' AS child_table, '{column}' AS fk_column, CAST({column} AS VARCHAR) AS value, "
            f"count(*) AS orphan_rows FROM {child} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {column}")
    return "\nUNION ALL\n".join(parts)


def _check_columns_sql() -> str:
    parts = []
    for table, column, rule, limit in column_rules():
        bad = f"{column} IS NULL" if rule == "required" else f"length({column}) > {limit}"
        parts.append(
            f"SELECT * FROM (SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {bad}) AS violations FROM {table}) WHERE violations > 0")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _check_unique_sql()
CHECK_FOREIGN_KEYS_SQL = _check_foreign_keys_sql()
CHECK_COLUMNS_SQL = _check_columns_sql()
