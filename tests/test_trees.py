from __future__ import annotations

import re

import pytest

from duebook.jobs.trees import compare_trees, rebrand_corpus
from duebook.operators import trees
from duebook.queries.trees import (
    REBRANDING_RENAMES,
    addon_path_rename,
    corpus_term_replace,
)
from duebook.sources.folders import list_folder, read_folder
from tests.support import to_multiset, by_key, read_feed_rows, read_files, write_files


def test_paths_compare_by_whole_segments(spark, tmp_path, out):
    shared_paths = ["addons/sale_stock/kept.py"]
    old_only_paths = [
        "addons/sale/models/a.py",
        "addons/sale_stock/__init__.py",
        "addons/sale_stock/tests",
        "addons/sale_stock/i18n/de.po",
        "setup.py",
    ]
    old_dir = write_files(
        tmp_path / "old", dict.fromkeys(shared_paths + old_only_paths, "")
    )
    new_dir = write_files(
        tmp_path / "new",
        dict.fromkeys([*shared_paths, "addons/sale_stock/new é.py"], ""),
    )
    missing_df = compare_trees(
        list_folder(spark, old_dir), list_folder(spark, new_dir), out
    ).read("missing")
    assert to_multiset(missing_df) == to_multiset(
        [
            ("new", "folder", "addons/sale", None),
            ("new", "module", "addons/sale", "sale"),
            ("new", "folder", "addons/sale/models", None),
            ("new", "file", "addons/sale_stock/__init__.py", "sale_stock"),
            ("new", "file", "addons/sale_stock/tests", "sale_stock"),
            ("old", "file", "addons/sale_stock/new é.py", "sale_stock"),
        ]
    )


def reference_replace(path, body):
    total = 0
    for old, new in (
        REBRANDING_RENAMES if body and path.endswith(trees.SOURCE_EXTENSIONS) else ()
    ):
        body, count = re.subn(rf"\b{old}\b", new, body)
        total += count
    return path, body, total


def test_term_replacement_matches_regex_reference(spark, data_dir):
    files = [row for row in read_feed_rows(data_dir, "tree_old") if not row["is_dir"]]
    expected = [
        (row["file_id"], *reference_replace(row["path"], row["body"])) for row in files
    ]
    assert to_multiset(corpus_term_replace(spark, data_dir)) == to_multiset(expected)


def test_word_boundaries_are_unicode_aware(frame):
    adjacent_chars = ["", " ", "-", "_", "é", "旧", "٣", "𠀀", "𝐀", "😀", "\r\n"]
    bodies = [
        f"{left}olderp{right}" for left in adjacent_chars for right in adjacent_chars
    ]
    defaults = {"path": "a.py", "is_dir": False}
    tree_df = frame(
        "landed_files",
        *({**defaults, "file_id": i, "body": b} for i, b in enumerate(bodies)),
    )
    expected = [
        (file_id, *reference_replace("a.py", body))
        for file_id, body in enumerate(bodies)
    ]
    assert to_multiset(
        trees.replace_terms_in_files(tree_df, REBRANDING_RENAMES)
    ) == to_multiset(expected)


def test_terms_and_replacements_are_treated_as_literals(frame):
    tree_df = frame(
        "landed_files", {"path": "a.py", "is_dir": False, "body": "a.b axb"}
    )
    assert (
        trees.replace_terms_in_files(tree_df, [("a.b", r"$1\x")]).first().body
        == r"$1\x axb"
    )


def test_each_path_segment_uses_first_matching_rename(frame):
    expected_paths = {
        "olderp/Olderp_x/myolderp.py": "newerp7/Newerp7_x/mynewerp7.py",
        "OLDERP-olderp": "OLDERP-newerp7",
    }
    tree_df = frame("landed_files", *({"path": path} for path in expected_paths))
    assert (
        by_key(
            trees.corpus_path_rename(tree_df, REBRANDING_RENAMES), "path", "new_path"
        )
        == expected_paths
    )


def test_rebrand_writes_updated_copy_of_folder(spark, tmp_path, out):
    # The undecodable file is synthetic.
    files = {
        "olderp/__init__.py": "import olderp\r\n",
        "olderp/a.md": "olderp",
        "raw.py": b"\xff",
    }
    tree_df = read_folder(spark, write_files(tmp_path / "in", files))
    version = rebrand_corpus(
        tree_df, out, REBRANDING_RENAMES, rename_paths=True, as_files=True
    )
    assert read_files(version.path("files")) == {
        "newerp7/__init__.py": "import newerp7\r\n",
        "newerp7/a.md": "olderp",
    }
    assert to_multiset(version.read("unreadable"), "path") == to_multiset([("raw.py",)])


def test_rebrand_raises_on_path_collision(frame, out):
    tree_df = frame(
        "landed_files",
        *({"path": p, "is_dir": False} for p in ("olderp.py", "newerp7.py")),
    )
    with pytest.raises(ValueError, match="newerp7.py"):
        rebrand_corpus(tree_df, out, REBRANDING_RENAMES, rename_paths=True)


def test_addon_rename_flags_path_collisions(spark, tables):
    paths = ["olderp/a_olderp.py", "newerp7/a_olderp.py", "olderp/b.py"]
    files = [
        {"file_id": file_id, "path": path, "is_dir": False}
        for file_id, path in enumerate(paths)
    ]
    renamed_df = addon_path_rename(spark, tables(addon_files=files).folder)
    assert by_key(renamed_df, "file_id", "new_path", "clashes") == {
        0: ("newerp7/a_newerp7.py", True),
        1: ("newerp7/a_newerp7.py", True),
        2: ("newerp7/b.py", False),
    }
