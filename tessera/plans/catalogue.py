"""Objects that were catalogued more than once: finding their records and merging them.

Two records describe the same object if either

* title words, artist, both years and medium are equal, whatever their case, order and punctuation, or
* the size is equal to the digit, the numbers in the title are the same, the titles differ by at most one
  letter missing from or mistyped in either, whatever their order, the artists share a name, and the years
  fall into one span of YEARS, as years up to half of that apart always do. Remarks of the inventory such as
  "(framed)" don't count as part of a title.

The second rule is written as keys that only such records share: a title is keyed by its letters in
alphabetical order, once as they are and once without each of them. So records meet by equality, no pairs
are compared, and work grows with the number of records. A number in the title sets works of a series
apart. Records linked through others are one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.groups import linked_groups
MATCH_INPUTS = ("id", "title", "artist_title", "date_start", "date_end", "medium_display", "dimensions")

#: Records of one object may date it differently within a span of so many years.
YEARS = 10

#: What inventories add to titles.
REMARKS = ("framed", "unframed", "signed", "unsigned", "recto", "verso", "revised")

MERGED_COLUMNS = (
    "title", "artist_title", "date_start", "date_end", "date_display", "medium_display", "artwork_type_title",
    "department_title", "place_of_origin", "style_title", "classification_title", "dimensions", "credit_line",
    "is_public_domain", "is_on_view", "colorfulness",
)
FLAGS = ("is_public_domain", "is_on_view")


def words(text: Column) -> Column:
    """Lower-cased words (letters and digits) in sorted order, ignoring punctuation and spacing."""
    return F.array_sort(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0))


def _key(*parts: str | Column) -> Column:
    """One text for several values, different for different values."""
    return F.to_json(F.array(*[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])).alias("key")


def _equal_records(artworks: DataFrame) -> DataFrame:
    """The key (id, key) that records with equal title words, artist, years and medium share."""
    fields = ["title", "artist_title", "date_start", "date_end", "medium_display"]
    rows = artworks.dropna(subset=fields).withColumn("title", F.array_join(words(F.col("title")), " "))
    key = _key("title", F.lower("artist_title"), "date_start", "date_end", F.lower("medium_display"))
    return rows.where("title != ''").select("id", key)


def _close_records(artworks: DataFrame) -> DataFrame:
    """The keys (id, key) by which records of one size meet although a letter of the title or the years differ."""
    remark = rf"(?i)[\s,(–—-]+({'|'.join(REMARKS)})\)?\s*$"
    title = F.lower(F.regexp_replace("title", remark, ""))
    year = F.coalesce("date_end", "date_start")
    names = words(F.coalesce("artist_title", F.lit("")))
    sizes = F.array_join(F.regexp_extract_all("dimensions", F.lit("[0-9.]+"), F.lit(0)), " ")
    numbers = F.array_join(F.array_sort(F.regexp_extract_all(title, F.lit(r"\p{N}+"), F.lit(0))), " ")
    # spans of the first kind start in the middle of those of the second
    spans = F.array(F.floor(year / YEARS) * 2, F.floor((year + YEARS // 2) / YEARS) * 2 + 1)
    rows = artworks.where(F.col("dimensions").rlike("[0-9]") & F.col("title").isNotNull() & year.isNotNull()).select(
        "id",
        F.array_join(F.array_sort(F.regexp_extract_all(title, F.lit(r"\p{L}"), F.lit(0))), "").alias("letters"),
        F.explode(F.when(F.size(names) > 0, F.array_distinct(names)).otherwise(F.array(F.lit("")))).alias("name"),
        sizes.alias("size"),
        numbers.alias("numbers"),
        spans.alias("spans"),
    )
    rows = rows.select("id", "letters", F.explode("spans").alias("span"), "name", "size", "numbers")
    rows = rows.select("id", "letters", _key("size", "numbers", "name", "span").alias("place"))
    # few records share all but the title with another one, and only those are spelled out
    shared = rows.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place").checkpoint()
    rows = rows.join(shared, "place", "left_semi").withColumn("k", F.explode(F.sequence(F.lit(0), F.length("letters"))))
    spelled = F.expr("if(k = 0, letters, concat(substring(letters, 1, k - 1), substring(letters, k + 1)))")
    return rows.select("id", _key("place", spelled)).distinct()


def same_objects(artworks: DataFrame) -> DataFrame:
    """Records (MATCH_INPUTS, one row per id) of objects catalogued more than once: id and duplicate_of.

    ``duplicate_of`` is the smallest id of the object, also for itself. Records without a match have no row.
    """
    keys = _equal_records(artworks).union(_close_records(artworks)).checkpoint()
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    links = keys.join(firsts, "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return linked_groups(links).select(F.col("key").alias("id"), F.col("first").alias("duplicate_of"))


def near_duplicate_artworks(artworks: DataFrame) -> DataFrame:
    """Records that describe the same object as another one, each paired with the object's smallest id.

    The output grows with the number of such records, never with its square.
    """
    artworks = artworks.where("id != ''")
    members = same_objects(artworks).checkpoint()
    sizes = members.groupBy("duplicate_of").agg(F.count("*").alias("group_size"))
    others = members.where("id != duplicate_of").join(sizes, "duplicate_of")
    return artworks.join(others, "id").select(
        "id", "duplicate_of", "title", "artist_title", "date_start", "date_end", "group_size"
    )


def merged_catalogue(artworks: DataFrame) -> DataFrame:
    """One row per object: its smallest id, all its ids, and every field from the first record that has it.

    A flag is true if it is for any record. Only records of objects with several ones are grouped; all
    others go through as they are.
    """
    artworks = artworks.where("id != ''").select("id", *MERGED_COLUMNS).checkpoint()
    members = same_objects(artworks.select(*MATCH_INPUTS)).checkpoint()
    single = artworks.join(members, "id", "left_anti").select("id", F.array("id").alias("ids"), *MERGED_COLUMNS)
    known = [
        F.bool_or(c).alias(c) if c in FLAGS else F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)
        for c in MERGED_COLUMNS
    ]
    several = artworks.join(members, "id").groupBy("duplicate_of").agg(F.array_sort(F.collect_set("id")).alias("ids"), *known)
    return single.union(several.select(F.col("duplicate_of").alias("id"), "ids", *MERGED_COLUMNS))
