"""The points of finished charts, all figures in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column of each figure's table that gives the panel, the series, x and y; None where a chart has none.
CHARTS = {
    "top_emitters": (None, None, "country_name", "co2_gt"),
    "yearly_total": (None, None, "year", "co2_gt"),
    "change_total": (None, None, "period", "dif_gt"),
    "yearly_by_type": (None, "type", "year", "co2_gt"),
    "change_by_type": (None, "type", "period", "dif_gt"),
    "yearly_by_income_type": ("income_group", "type", "year", "log_co2"),
    "recent_change_by_region": (None, "region", "period", "dif_gt"),
    "map_table": (None, "name", "iso3", "log_co2"),
}
POINT_COLUMNS = ("figure", "panel", "series", "x", "y")


def chart_points(tables: dict[str, DataFrame], charts=CHARTS) -> DataFrame:
    """(figure, panel, series, x, y): one row per row of every chart's table.

    ``tables`` holds each figure's table under its name. Labels and years are
    text; a point without a value keeps its row, with a null y.
    """
    def points(figure: str) -> DataFrame:
        *labels, y = charts[figure]
        texts = [F.lit(None).cast("string") if c is None else F.col(c).cast("string") for c in labels]
        columns = [F.lit(figure), *texts, F.col(y).cast("double")]
        return tables[figure].select(*[c.alias(n) for c, n in zip(columns, POINT_COLUMNS)])

    return reduce(DataFrame.unionByName, [points(figure) for figure in charts])
