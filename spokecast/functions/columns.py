"""Helpers for building multiple SQL expressions at once."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokecast.settings import TARGETS


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one column per keyword: ``aliased_exprs(readings="count(*)")`` gives ``count(*) AS readings``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def explode_targets(**templates: str) -> Column:
    """Unpivot each row into one row per target, with a ``target`` column and one column per keyword.

    In each template, ``{count}`` is replaced with the target's count column and ``{unit}`` with "bike" or
    "dock". For example: ``explode_targets(actual="{count}", predicted="mean_{unit}s")``.
    """
    stack_args = []
    for count_col, unit in TARGETS.items():
        stack_args.append(f"'{count_col}'")
        stack_args.extend(
            template.format(count=count_col, unit=unit)
            for template in templates.values()
        )
    return expr(
        f"stack({len(TARGETS)}, {', '.join(stack_args)}) AS (target, {', '.join(templates)})"
    )


def all_rows_equal(*columns: str) -> Column:
    """Build an aggregate that is true if all rows in a group match on ``columns``, using null-safe equality."""
    conditions = [
        f"(count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))"
        for c in columns
    ]
    return expr(" AND ".join(conditions))
