"""Nutrition metrics from the food catalogues, by manufacturer, nutrient and pet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from roomtide.analytics.pets import (
    DOWNLOAD_ORDER,
    FAVOURITE_FOODS_READER,
    normalize_food_names,
)
from roomtide.functions.columns import alias_columns, make_struct
from roomtide.functions.numbers import parse_double, parse_integer
from roomtide.functions.text import strip_white_space
from roomtide.functions.xml import child_entries, child_text
from roomtide.operators.json_rows import explode_json_array
from roomtide.operators.lookups import salted_join
from roomtide.operators.ranking import latest_per_key
from roomtide.operators.shaping import with_columns_once, repartition_small_input
from roomtide.plans.foods import FAMILY_TAGS, explode_foods, with_foods
from roomtide.plans.pets import PETS_KEY


def summarize_by_manufacturer(documents: DataFrame) -> DataFrame:
    """Aggregate sodium and protein by manufacturer, using each source's latest catalogue."""
    fields = {tag: child_text(tag) for tag in ("name", "mfr", "sodium", "protein")}
    catalogues = with_foods(
        repartition_small_input(documents, "doc_id"), fields
    ).filter(array_size("foods") > 0)
    foods = (
        latest_per_key(catalogues, ["source_id"], DOWNLOAD_ORDER)
        .select("source_id", inline("foods"))
        .filter(col("mfr").isNotNull())
        .withColumns(
            {"sodium": parse_integer("sodium"), "protein": parse_integer("protein")}
        )
    )
    is_rankable = col("sodium").isNotNull() & col("name").isNotNull()
    sodium_desc_key = when(is_rankable, struct(-col("sodium").cast("bigint"), "name"))
    return foods.groupBy("mfr").agg(
        *alias_columns(
            n_foods=count("*"),
            n_names=count_distinct("name"),
            n_sources=count_distinct("source_id"),
            avg_sodium=avg("sodium"),
            max_sodium=F.max("sodium"),
            avg_protein=avg("protein"),
            saltiest=min_by("name", sodium_desc_key),
        )
    )


def explode_nutrients(documents: DataFrame) -> DataFrame:
    """Return one row per vitamin or mineral listed for each food."""
    fields = {tag: child_entries(tag) for tag in FAMILY_TAGS}
    families = array(
        *(make_struct(family=lit(tag), entries=tag) for tag in FAMILY_TAGS)
    )
    return (
        explode_foods(documents.select("doc_id", "body"), fields)
        .select("doc_id", "pos", inline(families))
        .select(
            "doc_id", "pos", "family", posexplode("entries").alias("entry", "listed")
        )
        .select("*", *alias_columns(nutrient="listed.tag", amount_text="listed.text"))
        .withColumn("amount", parse_double("amount_text"))
        .drop("listed")
    )


def compute_sodium_per_pet(
    pet_documents: DataFrame, food_documents: DataFrame
) -> DataFrame:
    """Join each pet's favourite foods to the catalogues and return the match count and mean sodium."""
    fields = {tag: child_text(tag) for tag in ("name", "sodium")}
    sodium_by_food = (
        explode_foods(food_documents.select("doc_id", "body"), fields)
        .filter(col("name").isNotNull())
        .groupBy(lower("name").alias("food"))
        .agg(avg(parse_integer("sodium")).alias("sodium"))
    )
    bodies = repartition_small_input(pet_documents.select("doc_id", "body"), "doc_id")
    pets = explode_json_array(bodies, "body", PETS_KEY, FAVOURITE_FOODS_READER)
    foods = array_distinct(normalize_food_names("element.favFoods", strip_white_space))
    favourites = with_columns_once(
        pets.filter(col("element").isNotNull()), foods=foods
    ).select("doc_id", "pos", explode_outer("foods").alias("food"))
    return (
        salted_join(favourites, sodium_by_food, ["food"], salt_by=["doc_id", "pos"])
        .groupBy("doc_id", "pos")
        .agg(
            *alias_columns(
                n_foods=count("food"),
                n_matched=count("sodium"),
                avg_sodium=avg("sodium"),
            )
        )
    )
