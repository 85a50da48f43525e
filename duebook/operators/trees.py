"""Diff source trees and apply product renames, with each tree stored as a table of files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from duebook.functions.text import or_default, path_segment, replace_each
from duebook.plans.joins import join_aggregated

# Tooling, translation and test folders, excluded from the diff at any depth.
IGNORED_FOLDERS = (".venv", ".git", ".idea", ".vscode", "__pycache__", "i18n", "tests")

# Direct subfolders of a folder with this name are treated as modules.
MODULE_ROOT = "addons"

SOURCE_EXTENSIONS = (".py", ".txt", ".xml", ".js", ".csv", ".css", ".scss")

_WORD_CHARS = r"\p{L}\p{N}_"

Renames = Sequence[tuple[str, str]]


def _parent_segments() -> Column:
    segments = split("path", "/")
    return F.slice(segments, 1, size(segments) - 1)


def path_inventory_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    tree_names: tuple[str, str] = ("old", "new"),
    ignored_folders: Sequence[str] = IGNORED_FOLDERS,
    module_root: str = MODULE_ROOT,
) -> DataFrame:
    """Return the folders, modules and module files that exist in only one of the two trees.

    `missing_in` names the tree that lacks the entry. Files under a missing folder are omitted.
    Paths are matched on whole segments by joining on each file's ancestors, so a missing `sale`
    folder does not suppress files in `sale_stock`.
    """
    is_dir = col("is_dir")
    folder_names = when(is_dir, split("path", "/")).otherwise(_parent_segments())
    entries_df = old_df.select("path", "is_dir", lit(True).alias("in_old")).unionByName(
        new_df.select("path", "is_dir", lit(False).alias("in_old"))
    )
    missing_in = when(bool_and("in_old"), tree_names[1]).when(
        ~bool_or("in_old"), tree_names[0]
    )
    missing_df = (
        entries_df.filter(~arrays_overlap(folder_names, lit(list(ignored_folders))))
        .groupBy("path", "is_dir")
        .agg(missing_in.alias("missing_in"))
        .filter(col("missing_in").isNotNull())
    )
    folders_df = missing_df.filter(is_dir)

    ancestors = transform(
        _parent_segments(),
        lambda _, i: array_join(F.slice(split("path", "/"), 1, i + 1), "/"),
    )
    file_ancestors_df = missing_df.filter(
        ~is_dir & array_contains(_parent_segments(), module_root)
    ).withColumn("folder", explode(ancestors))
    missing_folders_df = folders_df.select(
        "missing_in", col("path").alias("folder"), lit(True).alias("gone")
    )
    files_df = (
        join_aggregated(
            file_ancestors_df, missing_folders_df, ["missing_in", "folder"], "left"
        )
        .groupBy("missing_in", "path")
        .agg(count("gone").alias("missing_ancestors"))
        .filter(col("missing_ancestors") == 0)
    )

    is_module = path_segment("path", -2) == module_root
    folder_kinds = when(is_module, lit(["folder", "module"])).otherwise(lit(["folder"]))
    module = when(col("kind") == "file", path_segment("path", 2)).when(
        col("kind") == "module", path_segment("path", -1)
    )
    return (
        folders_df.select("missing_in", explode(folder_kinds).alias("kind"), "path")
        .unionByName(files_df.select("missing_in", lit("file").alias("kind"), "path"))
        .withColumn("module", module)
    )


def custom_modules(
    old_df: DataFrame, new_df: DataFrame, module_root: str = MODULE_ROOT
) -> DataFrame:
    """Return the top-level modules that exist in the old tree but not in the new one."""

    def get_modules(tree_df: DataFrame) -> DataFrame:
        name = path_segment("path", 2)
        is_top_level = (
            col("path").startswith(f"{module_root}/") & path_segment("path", 3).isNull()
        )
        return tree_df.filter(col("is_dir") & is_top_level & (name != "")).select(
            name.alias("module")
        )

    return get_modules(old_df).subtract(get_modules(new_df))


def spellings(old: str, new: str) -> Renames:
    """Return the lowercase, capitalized and uppercase variants of a rename pair."""
    return [
        (to_case(old), to_case(new))
        for to_case in (str.lower, str.capitalize, str.upper)
    ]


def replace_terms_in_files(
    tree_df: DataFrame, renames: Renames, extensions: Sequence[str] = SOURCE_EXTENSIONS
) -> DataFrame:
    """Replace whole-word matches in files with the given extensions.

    Returns all files with a `replacements` count. A match is a whole word if it is not adjacent to
    a Unicode letter, digit or underscore.
    """
    is_eligible = regexp_extract("path", r"\.[^./]*\z", 0).isin(list(extensions))
    files_df = tree_df.filter(~col("is_dir")).withColumn(
        "replacements", lit(0).cast("long")
    )
    for old, new in renames:
        # Capture the preceding character, because a lookbehind would see only half a surrogate pair.
        word_pattern = rf"(\A|[^{_WORD_CHARS}])\Q{old}\E(?![{_WORD_CHARS}])"
        is_candidate = is_eligible & col("body").contains(old)
        match_count = when(is_candidate, regexp_count("body", lit(word_pattern)))
        new_body = regexp_replace(
            "body", word_pattern, "$1" + re.sub(r"[\\$]", r"\\\g<0>", new)
        )
        files_df = files_df.withColumns(
            {
                "body": when(is_candidate, new_body).otherwise(col("body")),
                "replacements": col("replacements") + or_default(match_count, 0),
            }
        )
    return files_df.select("file_id", "path", "body", "replacements")


def corpus_path_rename(tree_df: DataFrame, renames: Renames) -> DataFrame:
    """Add a `new_path` column with the renamed path of every file and folder.

    Only the first matching pair in `renames` is applied to each path segment. Substrings of longer
    words also match.
    """

    def rename_segment(segment: Column) -> Column:
        candidates = (
            when(segment.contains(pair[0]), replace_each(segment, [pair]))
            for pair in renames
        )
        return coalesce(*candidates, segment)

    new_segments = transform(split("path", "/"), rename_segment)
    return tree_df.withColumn("new_path", array_join(new_segments, "/"))


def flag_path_collisions(renamed_df: DataFrame) -> DataFrame:
    """Add a `clashes` flag to the output of `corpus_path_rename`, true for duplicate new paths."""
    duplicates_df = renamed_df.groupBy("new_path").count().filter(col("count") > 1)
    joined_df = join_aggregated(renamed_df, duplicates_df, "new_path", "left")
    return joined_df.select(
        *renamed_df.columns, col("count").isNotNull().alias("clashes")
    )
