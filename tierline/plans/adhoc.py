"""Ad-hoc SQL over the layered tables.

The tables are registered in the session catalog as ``bronze.giao_dich``,
``silver.giao_dich``, ``gold.fact_giao_dich``, ``gold.dim_khach_hang``,
``gold.dim_san_pham`` and ``control.*``, so any Spark SQL statement can read
them; the result is a lazy DataFrame (nothing is fetched to the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.layers import Layers
from tierline.plans.common import HISTORY_MEMBERS_SQL
from tierline.plans.loads import fixture_landing, fresh_layers, load_run

# Default statement: a star query over gold.
STAR_QUERY = """
SELECT c.phan_khuc_khach_hang, p.loai_san_pham, count(*) AS facts, sum(f.so_luong) AS quantity
FROM gold.fact_giao_dich f
JOIN gold.dim_khach_hang c ON c.ma_khach_hang = f.ma_khach_hang
JOIN gold.dim_san_pham p ON p.ma_san_pham = f.ma_san_pham
GROUP BY c.phan_khuc_khach_hang, p.loai_san_pham
"""


def query(layers: Layers, statement: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement over the registered layers (named parameters
    are bound by Spark, never pasted into the text)."""
    layers.register()
    return layers.spark.sql(statement, args=args) if args else layers.spark.sql(statement)


def run_sql_query(spark: SparkSession, folder: str, statement: str = STAR_QUERY) -> DataFrame:
    """Load every loadable landed file of the folder into new layers, then run
    ``statement`` over them."""
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    return query(layers, statement)


STAR_QUERY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL}
SELECT c.phan_khuc_khach_hang, p.loai_san_pham, count(*)::BIGINT AS facts, sum(s.so_luong)::BIGINT AS quantity
FROM silver s JOIN customers c USING (ma_khach_hang) JOIN products p USING (ma_san_pham)
GROUP BY 1, 2
"""
