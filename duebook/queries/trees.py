"""Reports on the old and new versions of the application's source tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.trees import compare_trees, list_custom_modules, rebrand_corpus
from duebook.operators import trees
from duebook.plans.lineage import new_work_folder_path
from duebook.sources.formats import CSV
from duebook.sources.tables import Tables

OLD_TREE, NEW_TREE = "tree_old", "tree_new"

# Replacements from the old product name to the new one.
REBRANDING_RENAMES = trees.spellings("olderp", "newerp7")


def path_inventory_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files, folders and modules missing from either tree."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "tree-diff")
    result = compare_trees(
        tables.feed(OLD_TREE), tables.feed(NEW_TREE), output_dir, (OLD_TREE, NEW_TREE)
    )
    return result.read("missing")


def custom_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-on modules that are in the old tree but not in the new one."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder_path(spark, "custom-modules")
    result = list_custom_modules(
        tables.feed(OLD_TREE), tables.feed(NEW_TREE), output_dir
    )
    return result.read("modules", CSV).orderBy("module")


def corpus_term_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file in the old tree, with the product name replaced in source files."""
    tree_df = Tables(spark, data_dir).feed(OLD_TREE)
    output_dir = new_work_folder_path(spark, "rebrand")
    return rebrand_corpus(tree_df, output_dir, REBRANDING_RENAMES).read("corpus")


def corpus_path_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file and folder in the old tree to its path under the new product name."""
    renamed_df = trees.corpus_path_rename(
        Tables(spark, data_dir).feed(OLD_TREE), REBRANDING_RENAMES
    )
    return renamed_df.select("file_id", "path", "is_dir", "new_path")


def addon_path_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each add-on file and folder to its new path, and flag path collisions."""
    tree_df = Tables(spark, data_dir).read("addon_files").drop("body")
    return trees.flag_path_collisions(
        trees.corpus_path_rename(tree_df, REBRANDING_RENAMES)
    )
