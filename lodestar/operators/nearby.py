"""Sales within a given distance of a place, found through a grid of cells.

Places are points on a unit sphere, and the cells are cubes whose sides are as long as the
distance looked for, so everything near a place lies in its own or an adjoining cell. This
has no special cases at the poles or the date line. Sales at one place are summed up first,
and each place is looked up once, however many listings share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees (haversine formula)."""
    lat = F.sin(F.radians(lat2 - lat1) / 2)
    lon = F.sin(F.radians(lon2 - lon1) / 2)
    share = lat * lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon * lon
    return F.asin(F.sqrt(F.least(share, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _cell(km: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # A little wider than the distance, so that rounding never skips a cell.
    side = km / EARTH_RADIUS_KM * 1.001
    return [F.floor(x / side) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def add_nearby_prices(listings: DataFrame, sales: DataFrame, km: float = 5.0) -> DataFrame:
    """Add ``sales``, the number of sales within ``km`` of each listing, and their ``mean_price``.

    Both inputs have latitude and longitude in degrees, ``sales`` also ``label``, the price. A
    listing with no sale near it, or without coordinates, has 0 sales and no mean.
    """
    sold = sales.groupBy("latitude", "longitude").agg(F.count("label").alias("_count"), F.sum("label").alias("_sum"))
    sold = sold.select(
        F.struct(*[c.alias(n) for c, n in zip(_cell(km), "xyz")]).alias("_cell"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_count", "_sum",
    )
    places = listings.select("latitude", "longitude").distinct()
    for name, cell in zip("xyz", _cell(km)):
        places = places.select("*", F.explode(F.array(cell - 1, cell, cell + 1)).alias(name))
    near = (
        places.select("latitude", "longitude", F.struct("x", "y", "z").alias("_cell"))
        .join(sold, "_cell")
        .where(great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= km)
        .groupBy("latitude", "longitude")
        .agg(F.sum("_count").alias("sales"), (F.sum("_sum") / F.sum("_count")).alias("mean_price"))
    )
    return listings.join(near, ["latitude", "longitude"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("bigint"))
