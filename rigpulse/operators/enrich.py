"""Silver enrichment: equipment age and the status and maintenance flags.

Enrichment is a pure projection over bronze: no shuffle, and Catalyst folds
the run date and limits into constants inside one generated-code stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigpulse.functions import rules as R
from rigpulse.functions.timeparse import utc_date
from rigpulse.schemas import BRONZE_COLUMNS, SILVER_COLUMNS


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def equipment_age_days(df: DataFrame, as_of) -> DataFrame:
    """Calendar days from the installation date to ``as_of``; negative for later installs."""
    return df.withColumn(
        "equipment_age_days", F.datediff(F.lit(_as_date(as_of)), utc_date("installation_date")).cast("int")
    )


def silver_enrich(
    bronze: DataFrame, as_of, thresholds: R.Thresholds = R.DEFAULT_THRESHOLDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``equipment_age_days``, ``equipment_status`` and ``maintenance_needed`` to every row.

    Of other columns only those in ``keep`` stay.
    """
    aged = equipment_age_days(bronze.select(*BRONZE_COLUMNS, *keep), as_of)
    return aged.withColumns(
        {
            "equipment_status": R.equipment_status(thresholds),
            "maintenance_needed": R.maintenance_needed(thresholds),
        }
    ).select(*SILVER_COLUMNS, *keep)


def _condition(measure: str, op: str, limit: float, equipment_type) -> Column:
    value = F.col(measure)
    if op == ">":
        test = value > F.lit(float(limit))
    elif op == "<":
        test = value < F.lit(float(limit))
    else:
        raise ValueError(f"unsupported rule operator {op!r}")
    test = R.holds(test)
    if equipment_type is not None:
        test = test & R.holds(F.col("equipment_type") == F.lit(equipment_type))
    return test


FLAG_DEFAULTS = {"equipment_status": "NORMAL", "maintenance_needed": "NO"}


def compile_rule_table(rule_rows, defaults: dict[str, str] = FLAG_DEFAULTS) -> dict[str, Column]:
    """Turn rule-table rows into one flag expression per flag.

    A condition holds when its type is NULL or equals the row's type exactly and
    its measure compares with the limit by its operator. A clause holds when
    all its conditions hold; a flag takes the clause's value when any clause of
    that flag holds, else the flag's default.
    """
    clauses: dict[tuple[str, int], tuple[str, list[Column]]] = {}
    for r in sorted(rule_rows, key=lambda r: (r["flag"], r["clause_id"], r["condition_id"])):
        key = (r["flag"], r["clause_id"])
        value, conds = clauses.setdefault(key, (r["flag_value"], []))
        if value != r["flag_value"]:
            raise ValueError(f"clause {key} names two values: {value!r} and {r['flag_value']!r}")
        conds.append(_condition(r["measure"], r["op"], r["limit_value"], r["equipment_type"]))
    out: dict[str, Column] = {}
    for flag, default in defaults.items():
        expr = F.lit(default)
        # Later clauses are wrapped first, so the lowest clause id is tested first.
        for (f, _cid), (value, conds) in sorted(clauses.items(), reverse=True):
            if f == flag:
                expr = F.when(reduce(lambda a, b: a & b, conds), F.lit(value)).otherwise(expr)
        out[flag] = expr
    unknown = {f for f, _ in clauses} - set(defaults)
    if unknown:
        raise ValueError(f"rule table names unknown flags: {sorted(unknown)}")
    return out


def load_rule_table(rule_limits: DataFrame) -> list:
    """Read the rule table (a small configuration table) to the driver."""
    rows = rule_limits.select(
        "condition_id", "clause_id", "flag", "flag_value", "equipment_type", "measure", "op", "limit_value"
    ).collect()
    return [r.asDict() for r in rows]


def rules_from_config(bronze: DataFrame, rule_limits: DataFrame, as_of) -> DataFrame:
    """Silver enrichment driven by a rule table instead of fixed limits."""
    flags = compile_rule_table(load_rule_table(rule_limits))
    aged = equipment_age_days(bronze.select(*BRONZE_COLUMNS), as_of)
    return aged.withColumns(flags).select(*SILVER_COLUMNS)


def rule_hit_summary(silver: DataFrame, thresholds: R.Thresholds = R.DEFAULT_THRESHOLDS) -> DataFrame:
    """How often each maintenance rule fires, and fires alone, plus the ``any_rule`` total.

    One pass: each rule becomes a 0/1 column and a single aggregation sums them.
    """
    rules = {name: R.holds(cond) for name, cond in R.maintenance_rules(thresholds).items()}
    names = list(rules)
    aggs = []
    for name in names:
        others = [rules[o] for o in names if o != name]
        alone = rules[name] & ~reduce(lambda a, b: a | b, others)
        aggs.append(F.count_if(rules[name]).alias(f"f_{name}"))
        aggs.append(F.count_if(alone).alias(f"a_{name}"))
    aggs.append(F.count_if(F.col("maintenance_needed") == "YES").alias("f_any_rule"))
    totals = silver.agg(*aggs)
    stack = ", ".join(
        [f"'{n}', f_{n}, a_{n}" for n in names] + ["'any_rule', f_any_rule, f_any_rule"]
    )
    return totals.selectExpr(f"stack({len(names) + 1}, {stack}) as (rule_name, fires, fires_alone)").select(
        "rule_name", F.col("fires").cast("long"), F.col("fires_alone").cast("long")
    )
