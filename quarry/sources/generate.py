"""Repeatable generated tables: people, suppliers and uniform vectors.

Every value is derived from ``(seed, column, id)`` through a hash, never from
a random generator's state, so the same parameters give the same rows however
Spark partitions the id range.  ``spark.range`` spreads the ids over the
cluster, so tables of any size are generated in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.order import with_position

# Word lists the generators draw from (invented names and places).
GIVEN_NAMES = [
    "Ada", "Bram", "Chidi", "Dara", "Elin", "Farid", "Greta", "Hiro", "Ines", "Jonas", "Kaia", "Luca",
    "Mina", "Nils", "Omar", "Pavel", "Quinn", "Rhea", "Sami", "Tove", "Umar", "Vera", "Wen", "Xiu",
    "Yara", "Zoltan",
]
SURNAMES = [
    "Abernathy", "Brightwater", "Calder", "Dunmore", "Eskildsen", "Fairlow", "Gruber", "Hollins",
    "Ibarra", "Kettering", "Lindqvist", "Marlowe", "Nakamura", "Okonkwo", "Pennick", "Quarles",
    "Rosenthal", "Sorby", "Thistlewood", "Underhill", "Vasquez", "Whitcombe", "Yildirim", "Zelenko",
]
COMPANY_WORDS = [
    "Acorn", "Beacon", "Cobalt", "Delta", "Ember", "Fjord", "Granite", "Harbor", "Iris", "Juniper",
    "Keystone", "Lumen", "Meridian", "Northwind", "Orchid", "Pinnacle", "Quartz", "Redwood",
]
COMPANY_SUFFIXES = ["Ltd", "Group", "Partners", "Systems", "Supply", "Works", "Labs", "Holdings"]
STREETS = ["Oak", "Maple", "Cedar", "Elm", "Birch", "Willow", "Aspen", "Pine", "Spruce", "Hazel"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Way", "Court", "Drive", "Place"]
CITIES = [
    "Copperton", "Elmsworth", "Glenrock", "Harlow Springs", "Ironvale", "Juniper Bay", "Kingsmere",
    "Lakeside", "Millbrook", "Northgate", "Oakridge", "Pinecrest", "Riverton", "Stonebridge",
]
STATES = [
    "Alder", "Brookfield", "Coastland", "Dunmoor", "Eastmarch", "Fernvale", "Greyhaven", "Highmoor",
    "Ivywood", "Westreach",
]
EMAIL_DOMAINS = ["mail.example", "post.example", "inbox.example", "supplier.example"]


def hash_int(seed: int, column: str, id_col: Column) -> Column:
    """A non-negative integer below 2**32 from the first 8 hex digits of md5('seed:column:id')."""
    text = F.concat(F.lit(f"{seed}:{column}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def pick(values: Sequence[str], seed: int, column: str, id_col: Column) -> Column:
    """One element of a literal list, chosen by the hash."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(hash_int(seed, column, id_col), F.lit(len(values))) + 1).cast("int"))


def generate_people(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """People with name, age in [20, 100), company, email, address, phone, city and state."""
    i = F.col("id")
    given, family = pick(GIVEN_NAMES, seed, "given", i), pick(SURNAMES, seed, "surname", i)
    domain = pick(EMAIL_DOMAINS, seed, "domain", i)
    number = (F.pmod(hash_int(seed, "house", i), F.lit(9999)) + 1).cast("string")
    phone_digits = F.lpad(F.pmod(hash_int(seed, "phone", i), F.lit(10**7)).cast("string"), 7, "0")
    return spark.range(n).select(
        i.alias("id"),
        F.concat_ws(" ", given, family).alias("name"),
        (F.lit(20) + F.pmod(hash_int(seed, "age", i), F.lit(80))).cast("int").alias("age"),
        F.concat_ws(" ", pick(COMPANY_WORDS, seed, "company", i), pick(COMPANY_SUFFIXES, seed, "suffix", i)).alias(
            "company"
        ),
        F.concat(F.lower(given), F.lit("."), F.lower(family), i.cast("string"), F.lit("@"), domain).alias("email"),
        F.concat_ws(" ", number, pick(STREETS, seed, "street", i), pick(STREET_KINDS, seed, "kind", i)).alias(
            "address"
        ),
        F.concat(F.lit("555-"), F.substring(phone_digits, 1, 3), F.lit("-"), F.substring(phone_digits, 4, 4)).alias(
            "phone"
        ),
        pick(CITIES, seed, "city", i).alias("city"),
        pick(STATES, seed, "state", i).alias("state"),
    )


def generate_suppliers(
    spark: SparkSession,
    n: int,
    companies: DataFrame,
    seed: int = 42,
    start_date: str = "2022-01-01",
    days: int = 730,
) -> DataFrame:
    """Supplier rows: contact, company drawn from ``companies`` (column ``company``), email, price, date.

    The distinct companies are numbered in order, and each row is joined to the
    number that it draws, so no task holds the whole list.
    """
    i = F.col("id")
    names = with_position(companies.select("company").distinct(), ["company"], name="__number", start=0)
    drawn = F.pmod(hash_int(seed, "company", i), F.lit(names.count()))
    given, family = pick(GIVEN_NAMES, seed, "given", i), pick(SURNAMES, seed, "surname", i)
    cents = F.pmod(hash_int(seed, "price", i), F.lit(999900)) + F.lit(100)
    return spark.range(n).withColumn("__number", drawn).join(names, "__number").select(
        i.alias("id"),
        F.concat_ws(" ", given, family).alias("supplier_contact"),
        "company",
        F.concat(F.lower(given), F.lit("."), F.lower(family), i.cast("string"), F.lit("@supplier.example")).alias(
            "email"
        ),
        (cents.cast("double") / F.lit(100.0)).alias("share_price"),
        F.date_add(F.to_date(F.lit(start_date)), F.pmod(hash_int(seed, "date", i), F.lit(days)).cast("int")).alias(
            "quote_date"
        ),
    )


def generate_vectors(spark: SparkSession, n: int, d: int, seed: int = 42) -> DataFrame:
    """An ``n`` x ``d`` matrix of doubles uniform in [0, 1), one array per row."""
    i = F.col("id")
    text = lambda j: F.concat(F.lit(f"{seed}:values:"), i.cast("string"), F.lit(":"), j.cast("string"))
    values = F.transform(
        F.sequence(F.lit(0), F.lit(d - 1)),
        lambda j: F.conv(F.substring(F.md5(text(j)), 1, 8), 16, 10).cast("double") / F.lit(float(2**32)),
    )
    return spark.range(n).select(i.alias("id"), values.alias("values"))
