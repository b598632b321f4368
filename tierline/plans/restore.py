"""Sales that cleaning dropped only because an attribute was missing, brought back.

A missing attribute of a customer or product is filled with the value that most
other rows of the same customer or product have. Rows that are complete then
join silver and the gold tables; bronze stays as it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.layers import Layers
from tierline.operators.cleaning import clean, complete
from tierline.operators.star import first_members, project_fact, unseen, with_attributes
from tierline.plans.common import HISTORY_SILVER_SQL
from tierline.plans.loads import fixture_landing, fresh_layers, load_run
from tierline.plans.upkeep import row_digest

BID = schemas.BATCH_ID
#: Per dimension its key and the attributes that can be filled.
FILLED = {schemas.CUSTOMER_KEY: schemas.CUSTOMER_COLUMNS[1:], schemas.PRODUCT_KEY: schemas.PRODUCT_COLUMNS[1:]}
_ATTRIBUTES = [c for columns in FILLED.values() for c in columns]


def restored_rows(rows: DataFrame, batch: list[str]) -> DataFrame:
    """Rows that only lacked attributes, filled and cleaned within each batch.

    An attribute takes the most frequent value of its key, of equally frequent
    ones the least; '' is a value. Rows that stay incomplete are left out."""
    others = [c for c in schemas.SOURCE_COLUMNS if c not in _ATTRIBUTES]
    found = rows.where(complete(others) & ~complete(_ATTRIBUTES))
    for key, attributes in FILLED.items():
        usual = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.mode(c, True).alias(f"_{c}") for c in attributes])
        joined = with_attributes(found, usual, key, [f"_{c}" for c in attributes])
        found = joined.withColumns({c: F.coalesce(c, f"_{c}") for c in attributes}).drop(*[f"_{c}" for c in attributes])
    return clean(found.select(*schemas.SOURCE_COLUMNS, *batch), batch)


def restore_incomplete(layers: Layers) -> DataFrame:
    """Add the restored rows of all loaded batches to silver, fact and, where their keys are new, the dimensions.

    Returns the rows added, with their file; a further call adds nothing. Silver
    is written last, so a stopped call is repeated in full. Tables derived from
    silver batch by batch, such as the daily sales, do not see these rows."""
    layers.create()
    silver = layers.read(L.SILVER)
    held = silver.select(BID, row_digest().alias("_digest"))
    filled = restored_rows(layers.read(L.BRONZE), [schemas.FILE_PATH, BID]).withColumn("_digest", row_digest())
    added = filled.join(held, [BID, "_digest"], "left_anti").drop("_digest").checkpoint()
    result = added.select(*schemas.SOURCE_COLUMNS, schemas.FILE_PATH)
    if added.isEmpty():
        return result
    # Restored rows form parts of their own: -1, -2 and so on. A stopped call has not written silver, so its part is replaced.
    part = min(layers.read_loads(L.SILVER).agg(F.min(L.LOAD)).first()[0] or 0, 0) - 1
    layers.write(L.FACT, project_fact(added, [BID]), part)
    for table, key, columns in ((L.CUSTOMERS, schemas.CUSTOMER_KEY, schemas.CUSTOMER_COLUMNS), (L.PRODUCTS, schemas.PRODUCT_KEY, schemas.PRODUCT_COLUMNS)):
        others = layers.read_loads(table).where(F.col(L.LOAD) != part)
        layers.write(table, unseen(first_members(added, key, columns, [BID], keep=[BID]), others, key), part)
    layers.write(L.SILVER, added.drop(schemas.FILE_PATH), part)
    return result


def restore_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load every file of the folder, then restore what lacked only attributes; returns the rows added."""
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    return restore_incomplete(layers)


def _usual_sql(key: str, column: str) -> str:
    ranked = f"SELECT {key}, {column}, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) AS place FROM landed WHERE {column} IS NOT NULL GROUP BY 1, 2"
    return f"usual_{column} AS (SELECT {key}, {column} AS u_{column} FROM ({ranked}) WHERE place = 1)"


_FILLED_SQL = ", ".join(f"COALESCE({c}, u_{c}) AS {c}" if c in _ATTRIBUTES else c for c in schemas.SOURCE_COLUMNS)
RESTORE_INCOMPLETE_ROWS_SQL = f"""
WITH {HISTORY_SILVER_SQL},
{", ".join(_usual_sql(key, c) for key, columns in FILLED.items() for c in columns)},
filled AS (
  SELECT {_FILLED_SQL}, file_path FROM landed
  {" ".join(f"LEFT JOIN usual_{c} USING ({key})" for key, columns in FILLED.items() for c in columns)}
)
SELECT DISTINCT * FROM filled WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.SOURCE_COLUMNS)} AND NOT isnan(gia) AND NOT isnan(tong_tien) AND tong_tien > 0
EXCEPT SELECT {", ".join(schemas.SOURCE_COLUMNS)}, file_path FROM silver
"""
