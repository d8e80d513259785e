"""Reader for headerless daily weather observation lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import double_or_null

MISSING_VALUE = -9999.0


def parse_weather_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``station,yyyymmdd,element,value,...`` lines -> ``(readings, invalid)``.

    Comma-split with no quoting. A valid reading has at least four fields and
    a decimal value other than the missing mark -9999. ``readings`` has
    ``station_id, obs_date, element string, value double`` (tenths of a
    degree C; the date stays text); ``invalid`` has ``line, reason``.
    """
    fields = F.split(F.col(line_col), ",")
    parsed = lines.select(
        F.col(line_col).alias("line"),
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("station_id"),
        F.get(fields, 1).alias("obs_date"),
        F.get(fields, 2).alias("element"),
        double_or_null(F.get(fields, 3)).alias("value"),
    )
    ok = (F.col("_n") >= 4) & F.col("value").isNotNull() & (F.col("value") != MISSING_VALUE)
    readings = parsed.where(ok).select("station_id", "obs_date", "element", "value")
    reason = (F.when(F.col("_n") < 4, "too few fields")
              .when(F.col("value").isNull(), "bad value")
              .otherwise("missing value"))
    invalid = parsed.where(~ok).select("line", reason.alias("reason"))
    return readings, invalid
