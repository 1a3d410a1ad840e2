"""Write feature tables as CSV with a well-known text (WKT) column, for bulk loaders and desktop tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from lotline.functions.wkt import as_wkt
from lotline.sources.wkt_tables import CSV_DIALECT, WKT_COLUMN

ROWS_PER_FILE = 1_000_000


def write_wkt_csv(features: DataFrame, folder: str, with_srid: bool = False) -> None:
    """Write features as CSV files in a new folder, without a shuffle. The first column is ``geom`` as WKT.

    With ``with_srid``, each WKT value includes its SRID. Null geometries and those of unknown kind are written as
    empty strings. Nested columns are serialized as JSON, and binary columns are hex-encoded.
    """

    def to_csv_column(field: StructField) -> Column:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return F.to_json(column).alias(field.name)
        return (
            F.hex(column).alias(field.name)
            if isinstance(field.dataType, BinaryType)
            else column
        )

    # A row with only a null would be a blank line, which readers skip. An empty string is quoted instead.
    wkt = F.coalesce(F.expr(as_wkt("geom", with_srid)), F.lit("")).alias(WKT_COLUMN)
    output_df = features.select(wkt, *map(to_csv_column, features.drop("geom").schema))
    output_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder, **CSV_DIALECT
    )
