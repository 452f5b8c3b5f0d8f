"""Paged JSON feeds. A page is `{"total_count": n, "results": [record, ...]}`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.errors import SchemaError
from rentlens.functions.text import strip_white_space

PAGE_SIZE = 100

# The fields of an occupation record: three levels of place, two of occupation, four projection years.
OCCUPATION_FIELDS = (
    "sa4_name",
    "sa3_name",
    "sa2_name",
    "code_1",
    "name_1",
    "code_2",
    "name_2",
    "sc2_2021",
    "sc2_2026",
    "sc2_2031",
    "sc2_2036",
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


@dataclass(frozen=True)
class Feed:
    """A feed's declared record: its required `fields`, read as text, and how they become columns.

    `nested` names, as 'field.key', what is required inside those fields that are objects.
    """

    name: str
    dataset: str
    fields: tuple[str, ...]
    flatten: Callable[[Column], list[Column]]
    nested: tuple[str, ...] = ()


def _flatten_suburb(record: Column) -> list[Column]:
    def coordinate(axis: str) -> Column:
        return F.from_json(record["geo_point_2d"], f"{axis} double", _STRICT_JSON)[axis]

    name = strip_white_space(record["suburb_name"])
    return [
        name.alias("suburb_name"),
        coordinate("lon").alias("longitude"),
        coordinate("lat").alias("latitude"),
    ]


def _flatten_occupation(record: Column) -> list[Column]:
    return [strip_white_space(record[name]).alias(name) for name in OCCUPATION_FIELDS]


SUBURB_FEED = Feed(
    "suburbs",
    "raw_suburbs",
    ("suburb_name", "geo_point_2d"),
    _flatten_suburb,
    ("geo_point_2d.lon", "geo_point_2d.lat"),
)
OCCUPATION_FEED = Feed(
    "occupations", "raw_occupations", OCCUPATION_FIELDS, _flatten_occupation
)


def parse_pages(pages: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Parse each `body` once, adding malformed, total_count, records and record_count.

    A page is malformed unless it is one complete JSON object whose results is an array of objects,
    null or absent; it then has no records. Without a `feed`, records are only counted.
    """
    fields = feed.fields if feed else ("unread",)
    body = F.col("body")
    if feed:
        # Quote bare numbers, which the parser would otherwise reformat: 12.50 must stay '12.50'.
        body = F.regexp_replace(
            body,
            rf'("(?:{"|".join(fields)})"\s*+:\s*+)({_JSON_NUMBER})(?=\s*[,}}])',
            '$1"$2"',
        )
    # from_json ignores whatever follows the first value. A seal placed behind the body is the second
    # element of the wrapping array only if the body was exactly one value.
    seal = F.xxhash64("body").cast("string")
    sealed = F.concat(
        F.lit('{"items":['), body, F.lit(',{"seal":"'), seal, F.lit('"}]}')
    )
    record = ", ".join(f"{name}: string" for name in fields)
    schema = f"items array<struct<total_count: string, results: array<struct<{record}>>, seal: string>>, damage string"

    items = F.col("parsed.items")
    page = F.get(items, 0)
    only_objects = F.coalesce(
        F.forall(page["results"], lambda element: element.isNotNull()), F.lit(True)
    )
    whole = (
        F.col("parsed.damage").isNull()
        & F.get(items, 1)["seal"].eqNullSafe(seal)
        & page.isNotNull()
    )
    total = F.regexp_extract(page["total_count"], r"\A(-?\d+)(?:\.0+)?\z", 1).try_cast(
        "bigint"
    )
    sound = ~F.col("malformed")
    return (
        # As a generator's output, the parse is not repeated in each filter that later uses it.
        pages.withColumn(
            "parsed", F.explode(F.array(F.from_json(sealed, schema, _STRICT_JSON)))
        )
        .withColumn("malformed", ~(whole & only_objects))
        .withColumns(
            {
                "total_count": F.when(sound, total),
                "records": F.when(sound, page["results"]),
            }
        )
        .withColumn("record_count", F.coalesce(F.array_size("records"), F.lit(0)))
        .drop("parsed")
    )


def feed_records(parsed: DataFrame, feed: Feed, keep: list[str]) -> DataFrame:
    """One flat row per record of parsed pages: the `keep` columns, record_no from 1, and the fields."""
    records = parsed.select(*keep, F.posexplode("records").alias("position", "record"))
    return records.select(
        *keep,
        (F.col("position") + 1).alias("record_no"),
        *feed.flatten(F.col("record")),
    )


def fields_present(feed: Feed) -> Column:
    """The required fields that some record of a parsed page has, if only as an explicit null."""
    keyed = F.from_json("body", "results array<map<string, string>>")["results"]
    required = F.lit(list(feed.fields))
    # One fully filled record settles it; only the rare other pages are parsed again for their keys.
    filled = F.exists(
        "records",
        lambda record: F.concat(*(record[name] for name in feed.fields)).isNotNull(),
    )
    outer = F.when(filled, required).when(
        F.col("record_count") > 0,
        F.array_intersect(required, F.flatten(F.transform(keyed, F.map_keys))),
    )

    def if_present(path: str) -> Column:
        field, key = path.split(".")
        return F.when(
            F.exists(
                "records",
                lambda record: F.array_contains(F.json_object_keys(record[field]), key),
            ),
            path,
        )

    return F.concat(outer, F.array_compact(F.array(*map(if_present, feed.nested))))


def require_fields(pages: DataFrame, feed: Feed) -> None:
    """Raise SchemaError if pages have records but their `fields_present` all lack a required field."""
    required = (*feed.fields, *feed.nested)
    seen = pages.agg(
        *(F.bool_or(F.array_contains("fields_present", name)) for name in required)
    ).first()
    absent = [name for name, found in zip(required, seen) if found is False]
    if absent:
        raise SchemaError(f"No record of the {feed.name} feed has: {', '.join(absent)}")
