"""A city model that grows by deliveries, without rebuilding what is stored.

Every table is partitioned by delivery, so loading one adds a slice to each table and
leaves the others as they are, generated IDs included. Dimension slices hold only what
is not stored yet. A delivery counts once its row counts are recorded, as the last
step: a load that stopped earlier is ignored by readers and replaced when the same
delivery is loaded again. Loads into one model must not run at the same time.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.plans import city as C
from dimweave.sinks import tables as T

_BY_DELIVERY = (("delivery", "string"),)
_RECORD = S.spec("deliveries", "table_name string, rows_before bigint, rows_after bigint")
#: Columns by which a dimension row is known, and the ID that is generated for it, if any.
_KNOWN_BY = {
    "date": (["date_id"], None),
    "host": (["host_id", "host_name"], None),
    "location": (["lat", "long"], "location_id"),
    "jurisdiction": (["jurisdiction_id", "jdesc"], None),
    "crime_type": (["ky_cd", "ofns_desc", "pd_cd", "pd_desc"], "ctype_id"),
}


class CityStore:
    """The stored city model of one namespace, as of its recorded deliveries."""

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self._spark, self._namespace = spark, namespace
        T.create_namespace(spark, namespace, root)
        for table in (*S.CITY_MODEL, _RECORD):
            if not spark.catalog.tableExists(f"{namespace}.{table.name}"):
                sliced = replace(table, columns=table.columns + _BY_DELIVERY, partition_by=("delivery",))
                T.create_table(spark, namespace, sliced)

        recorded = spark.table(f"{namespace}.{_RECORD.name}").select("delivery").distinct()
        #: The names of all complete deliveries.
        self.deliveries = [row["delivery"] for row in recorded.collect()]

    def table(self, name: str, loading: str | None = None) -> DataFrame:
        """The rows of one table that complete deliveries brought, and those of the one that is ``loading``."""
        counted = [*self.deliveries, *([loading] if loading else [])]
        return self._spark.table(f"{self._namespace}.{name}").where(F.col("delivery").isin(counted)).drop("delivery")

    def _put(self, name: str, rows: DataFrame, delivery: str) -> None:
        T.replace_slice(self._spark, f"{self._namespace}.{name}", "delivery", delivery, rows)

    def _put_new(self, name: str, rows: DataFrame, delivery: str) -> None:
        """Store the dimension rows that are not known yet, with IDs that no stored row has."""
        known_by, generated = _KNOWN_BY[name]
        stored = self.table(name)
        known = stored.select(*(F.col(c).alias(f"_{c}") for c in known_by))
        fresh = rows.join(known, [rows[c].eqNullSafe(known[f"_{c}"]) for c in known_by], "left_anti")
        if generated:
            last = stored.agg(F.max(generated)).first()[0] or 0
            fresh = fresh.withColumn(generated, F.col(generated) + last)
        self._put(name, fresh, delivery)

    def load(
        self,
        delivery: str,
        crimes: DataFrame | None = None,
        listings: DataFrame | None = None,
        weather: DataFrame | None = None,
    ) -> DataFrame:
        """Add a delivery of raw rows; returns ``table_name, rows_before, rows_after``.

        Any of the inputs may be missing. New crimes and listings refer to stored
        dimension rows where these exist. A cell keeps the neighbourhood it got when
        it was first stored. A delivery that is already loaded changes nothing, and
        its recorded counts are returned.
        """
        if delivery not in self.deliveries:
            before = self._counts()
            self._add(delivery, crimes, listings, weather)
            after = self._counts(delivery)
            rows = [(name, before[name], after[name]) for name in before]
            self._put(_RECORD.name, self._spark.createDataFrame(rows, _RECORD.schema), delivery)
            self.deliveries.append(delivery)
        recorded = self._spark.table(f"{self._namespace}.{_RECORD.name}")
        return recorded.where(F.col("delivery") == delivery).drop("delivery")

    def _add(self, delivery, crimes, listings, weather) -> None:
        nothing = lambda fields: self._spark.createDataFrame([], ", ".join(f"`{f}` string" for f in fields))
        calendar = C.calendar_dim(self._spark)
        clean, _ = C.clean_listings(nothing(S.LISTING_RAW_FIELDS) if listings is None else listings)
        crimes = nothing(S.CRIME_RAW_FIELDS) if crimes is None else crimes
        # Dimensions first: the facts join against the IDs that are stored.
        self._put_new("date", calendar.table.select(*S.DATE.names), delivery)
        self._put_new("host", C.host_dim(clean), delivery)
        self._put_new("location", C.location_dim(clean, crimes), delivery)
        self._put_new("jurisdiction", C.jurisdiction_dim(crimes), delivery)
        self._put_new("crime_type", C.crime_type_dim(crimes), delivery)
        if weather is not None:
            self._put("weather", C.weather_fact(weather, calendar), delivery)
        location = self.table("location", delivery)
        self._put("listing", C.listing_fact(clean, location), delivery)
        types, jurisdictions = self.table("crime_type", delivery), self.table("jurisdiction", delivery)
        self._put("crime", C.crime_fact(crimes, types, jurisdictions, location, calendar), delivery)

    def _counts(self, loading: str | None = None) -> dict[str, int]:
        counted = [self.table(t.name, loading).agg(F.count("*").alias("n")).select(F.lit(t.name), "n") for t in S.CITY_MODEL]
        return dict(reduce(DataFrame.union, counted).collect())
