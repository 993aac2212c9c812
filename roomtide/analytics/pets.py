"""Pet feed analytics: change detection between snapshots and favourite food rankings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    transform,
    trim,
    when,
)

from roomtide.functions.columns import ColumnOrName, make_struct
from roomtide.functions.json import AS_JSON, IF_STRING, JsonReader, array_of, struct_of
from roomtide.functions.text import sha256_digest
from roomtide.operators.json_rows import explode_json_array, with_json_array
from roomtide.operators.lookups import find_hot_keys
from roomtide.operators.ranking import latest_per_key, top_k
from roomtide.operators.sequences import add_position_and_neighbours
from roomtide.operators.shaping import with_columns_once, repartition_small_input
from roomtide.operators.sketches import find_frequent_items
from roomtide.plans.pets import PETS_KEY
from roomtide.storage.scratch import eager_checkpoint

DOWNLOAD_ORDER = ["fetched_at", "doc_id"]
TOP_FOODS = 5
# JSON fields compared to detect whether a pet has changed.
TRACKED_MEMBERS = ("species", "favFoods", "birthYear", "photo")
FAVOURITE_FOODS_READER = struct_of(favFoods=array_of(IF_STRING))


def normalize_food_names(
    foods: ColumnOrName, trim_fn: Callable[[Column], Column] = trim
) -> Column:
    """Trim and lowercase an array of food names, dropping blank entries."""
    names = transform(foods, lambda food: lower(trim_fn(food)))
    return F.filter(names, lambda name: name != "")


def _parse_snapshots(
    documents: DataFrame,
    pet_reader: JsonReader,
    transform_fn: Callable[[Column], Column],
) -> DataFrame:
    """Parse documents that have a pets array, applying ``transform_fn`` to each element of ``pets``."""
    parsed = with_json_array(
        repartition_small_input(documents, "doc_id"), "body", PETS_KEY, pet_reader
    )
    return parsed.filter(col("elements").isNotNull()).select(
        "source_id", *DOWNLOAD_ORDER, transform("elements", transform_fn).alias("pets")
    )


def detect_snapshot_changes(documents: DataFrame) -> DataFrame:
    """Return the pets ``added``, ``removed`` or ``changed`` since their source's previous snapshot."""

    def to_name_and_hash(pet: Column) -> Column:
        values = (coalesce(pet[name], lit("null")) for name in TRACKED_MEMBERS)
        return make_struct(
            name=pet["name"], state=sha256_digest(concat_ws(",", *values))
        )

    pet_reader = struct_of(dict.fromkeys(TRACKED_MEMBERS, AS_JSON), name=IF_STRING)
    snapshots = eager_checkpoint(
        _parse_snapshots(documents, pet_reader, to_name_and_hash)
    )
    keys = ["source_id"]
    ordered = add_position_and_neighbours(
        snapshots, keys, DOWNLOAD_ORDER, find_hot_keys(documents, keys)
    )

    # Each snapshot is compared twice: as the newer side of one diff and the older side of the next.
    newer_side = make_struct(
        doc_id="doc_id",
        fetched_at="fetched_at",
        previous_doc_id="previous.doc_id",
        is_newer=lit(True),
    )
    older_side = make_struct(
        doc_id="next.doc_id",
        fetched_at="next.fetched_at",
        previous_doc_id="doc_id",
        is_newer=lit(False),
    )
    diff_sides = ordered.select(
        "source_id", "pets", inline(array(newer_side, older_side))
    )
    pets = diff_sides.filter(col("doc_id").isNotNull()).select(
        "*", posexplode("pets").alias("pos", "pet")
    )

    def get_last_hash(side_filter: Column) -> Column:
        return max_by("pet.state", when(side_filter, col("pos")))

    new_hash = get_last_hash(col("is_newer"))
    old_hash = get_last_hash(~col("is_newer"))
    change_kind = (
        when(old_hash.isNull(), "added")
        .when(new_hash.isNull(), "removed")
        .when(new_hash != old_hash, "changed")
    )
    return (
        pets.filter(col("pet.name").isNotNull())
        .groupBy("doc_id", "pet.name", "source_id", "fetched_at", "previous_doc_id")
        .agg(change_kind.alias("change_kind"))
        .filter(col("change_kind").isNotNull())
    )


def get_top_foods_by_species(documents: DataFrame, k: int = TOP_FOODS) -> DataFrame:
    """Return the top ``k`` favourite foods per species, using each source's latest snapshot."""

    def extract_species_and_foods(pet: Column) -> Column:
        species = lower(trim(pet["species"]))
        return make_struct(
            species=species, foods=array_distinct(normalize_food_names(pet["favFoods"]))
        )

    pet_reader = struct_of(species=IF_STRING, favFoods=array_of(IF_STRING))
    snapshots = _parse_snapshots(documents, pet_reader, extract_species_and_foods)
    counts = (
        latest_per_key(snapshots, ["source_id"], DOWNLOAD_ORDER)
        .select(inline("pets"))
        .filter(col("species") != "")
        .select("species", explode("foods").alias("food"))
        .groupBy("species", "food")
        .agg(count("*").alias("n_pets"))
    )
    return top_k(counts, "n_pets", "food", k, ["species"]).select(
        "species", col("rank").alias("food_rank"), "food", "n_pets"
    )


def find_frequent_foods(documents: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return foods whose share of all mentions is at least ``min_support``, via ``find_frequent_items``."""
    bodies = repartition_small_input(documents.select("doc_id", "body"), "doc_id")
    pets = explode_json_array(bodies, "body", PETS_KEY, FAVOURITE_FOODS_READER)
    mentions = with_columns_once(
        pets, foods=normalize_food_names("element.favFoods")
    ).select(explode("foods").alias("food"))
    return find_frequent_items(mentions, "food", min_support).withColumnRenamed(
        "n_rows", "n_mentions"
    )
