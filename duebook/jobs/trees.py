"""Jobs that compare and rewrite source trees, represented as DataFrames of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.operators import trees
from duebook.operators.trees import SOURCE_EXTENSIONS, Renames
from duebook.sources.folders import write_folder
from duebook.sources.formats import CSV
from duebook.sources.outputs import Output, TableWriteSpec, Version


def compare_trees(
    old_tree: DataFrame,
    new_tree: DataFrame,
    out: str,
    tree_names: tuple[str, str] = ("old", "new"),
) -> Version:
    """Publish the paths `missing` from either tree, partitioned by side and kind, sorted by module."""
    partition_columns = ["missing_in", "kind"]
    missing = trees.path_inventory_diff(old_tree, new_tree, tree_names)
    write_spec = TableWriteSpec(
        missing.sortWithinPartitions(*partition_columns, "module", "path"),
        partition_by=partition_columns,
    )
    return Output(old_tree.sparkSession, out).publish(missing=write_spec)


def list_custom_modules(old_tree: DataFrame, new_tree: DataFrame, out: str) -> Version:
    """Publish the `modules` that exist only in the old tree, as a sorted CSV list."""
    modules = trees.custom_modules(old_tree, new_tree).orderBy("module")
    return Output(old_tree.sparkSession, out).publish(
        modules=TableWriteSpec(modules, CSV)
    )


def rebrand_corpus(
    tree: DataFrame,
    out: str,
    renames: Renames,
    extensions: Sequence[str] = SOURCE_EXTENSIONS,
    *,
    rename_paths: bool = False,
    as_files: bool = False,
) -> Version:
    """Publish the rewritten `corpus` and a table of `unreadable` files.

    Paths are unchanged unless `rename_paths` is set. If `as_files` is set, the readable files are
    also written to the folder `files`.
    """
    corpus = trees.replace_terms_in_files(tree, renames, extensions)
    if rename_paths:
        renamed = trees.corpus_path_rename(corpus, renames)
        corpus = renamed.withColumn("path", col("new_path")).drop("new_path")
        if collision := corpus.groupBy("path").count().filter(col("count") > 1).first():
            raise ValueError(f"Several files would be named {collision.path}.")
    unreadable = tree.filter(~col("is_dir") & col("body").isNull()).select(
        "file_id", "path"
    )
    with Output(tree.sparkSession, out).new_version() as version:
        version.write_all(corpus=corpus, unreadable=unreadable)
        if as_files:
            write_folder(
                version.read("corpus").dropna(subset="body"), version.path("files")
            )
    return version
