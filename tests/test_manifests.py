"""Tests for batch exports that discover files from manifests instead of listing the input folder."""

from __future__ import annotations

import zipfile
from unittest.mock import Mock

import pytest

from duebook.jobs import register
from duebook.jobs.invoices import export_supplier_invoices
from duebook.sources import folders, register_xml
from tests.support import by_key, read_files, write_files


@pytest.fixture(autouse=True)
def no_listing(monkeypatch):
    monkeypatch.setattr(folders, "list_folder", Mock(side_effect=AssertionError))


def test_each_invoice_in_manifest_is_exported_once_or_quarantined(spark, tmp_path, out):
    write_files(
        tmp_path / "feed",
        dict.fromkeys(["in/a.json", "in/b.json", "outside.json"], "{}"),
    )
    manifest_files = {
        "1.txt": "a.json\n\nmissing.json\n",
        "later/2.txt": "a.json\n../outside.json",
    }
    manifest_dir = write_files(tmp_path / "manifests", manifest_files)
    result = export_supplier_invoices(
        spark, str(tmp_path / "feed/in"), out, manifests=manifest_dir
    )
    assert list(read_files(result.path("requests"))) == ["a.json.xml"]
    assert by_key(
        result.read("manifest").join(result.read("files"), "file_id"), "path", "status"
    ) == {
        "a.json": "exported",
        "missing.json": "quarantined",
        "../outside.json": "quarantined",
    }


def test_each_archive_in_manifest_is_read_once_or_reported(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    for name in ("in/a.zip", "in/b.zip", "outside.zip"):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("part.xml", "<Transfer><ABR><ABN>1</ABN></ABR></Transfer>")
    manifest_files = {"1.txt": "a.zip\na.zip\nnotes.txt\nmissing.zip\n../outside.zip"}
    manifest_dir = write_files(tmp_path / "manifests", manifest_files)
    result = register.export_archives(
        spark, str(tmp_path / "in"), out, manifests=manifest_dir
    )
    assert register.read_archive_export(spark, out).count() == 1
    assert {row.path for row in result.read("broken").collect()} == {
        "missing.zip",
        "../outside.zip",
    }


def test_each_register_file_in_manifest_is_exported_once_or_reported(
    spark, tmp_path, out
):
    body = "<Transfer><ABR><ABN>1</ABN></ABR></Transfer>"
    write_files(tmp_path, dict.fromkeys(["in/a.xml", "in/b.xml", "outside.xml"], body))
    manifest_files = {"1.txt": "a.xml\na.xml\nnotes.txt\nmissing.xml\n../outside.xml"}
    manifest_dir = write_files(tmp_path / "manifests", manifest_files)
    source = register_xml.from_folders(
        spark, [str(tmp_path / "in")], manifests=[manifest_dir]
    )
    report_df = register.export_register(source, out).read("report")
    assert register.read_register_export(spark, out).count() == 1
    assert by_key(report_df, "path", "status") == {
        "in/a.xml": "ok",
        "in/missing.xml": "error",
        "in/../outside.xml": "error",
    }
