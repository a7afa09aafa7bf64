"""Jobs: the daily layer builds, publishing, verification and the analyses.

:mod:`rigpulse.plans.daily` holds the daily bronze, silver and gold jobs
with explicit storage roots; :mod:`rigpulse.plans.runs` wraps every job and
analysis as a function of ``(spark, data_dir)`` over a folder of input
tables, which is how they are scheduled and checked.
"""

from importlib import resources

# Shared building blocks that the statements may name as tables.
_LAYERS = ("bronze", "silver", "delivery", "merged")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The DuckDB statement for the job ``name``, stored as ``<name>.sql`` beside the jobs.

    These statements state, independently of Spark, what the jobs return.
    Each reads the input tables as views named after them
    (``sensor_readings``, ``readings_delta``, ``maintenance_orders``,
    ``asset_register``, ``rule_limits``, ``order_lines``,
    ``equipment_models``) and may name ``bronze`` and
    ``silver`` (cleaned and enriched readings), ``delivery`` (the cleaned
    later delivery) and ``merged`` (readings after merging it), which are
    prepended as common table expressions.
    """
    ctes = ",\n".join(f"{layer} AS (\n{_read(layer)}\n)" for layer in _LAYERS)
    lines = _read(name).strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def statements() -> list[str]:
    """Names of the jobs with a stored statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in _LAYERS
    )
