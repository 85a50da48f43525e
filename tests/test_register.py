from __future__ import annotations

import csv
import io
import json
import random
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from duebook.jobs import register as jobs
from duebook.operators import register
from duebook.queries import register as reports
from duebook.queries import load_sql_statement
from duebook.sources import register_xml
from duebook.sources.folders import number_in_name
from duebook.sources.outputs import Output
from tests import by_hand
from tests.support import (
    to_multiset,
    by_key,
    run_sql,
    stopped_at_commit,
    read_stored_rows,
    write_files,
)

# A synthetic record with repeated elements, entity references and irregular whitespace.
FULL_RECORD = """<ABR recordLastUpdatedDate="20240101">
  <ABN status="ACT" ABNStatusFromDate="20000701">00000000001</ABN><ABN status="CAN">2</ABN>
  <EntityType><EntityTypeInd>PRV</EntityTypeInd><EntityTypeText/></EntityType>
  <EntityType><EntityTypeText>Second</EntityTypeText></EntityType>
  <MainEntity/>
  <MainEntity>
    <NonIndividualName type="MN">
      <NonIndividualNameText> Caf&#233; "A" &amp; B,\\&#13;\nLtd </NonIndividualNameText>
    </NonIndividualName>
    <BusinessAddress><AddressDetails><State> </State><Postcode>0800</Postcode></AddressDetails>
    </BusinessAddress>
  </MainEntity>
  <LegalEntity><IndividualName><GivenName>One</GivenName><GivenName>Two</GivenName>
    <FamilyName><![CDATA[<Last>]]></FamilyName></IndividualName></LegalEntity>
  <Unknown><Deep a="1">text</Deep></Unknown><!-- a comment -->
  <GST status="ACT"/><DGR/><DGR DGRStatusFromDate="20100101"/>
  <BusinessName><OrganisationName>Shop</OrganisationName><OrganisationName/></BusinessName>
  <BusinessName/><BusinessName><OrganisationName>Stall</OrganisationName></BusinessName>
</ABR>"""


def business(abn, updated="20240101", status="ACT"):
    return f'<ABR recordLastUpdatedDate="{updated}"><ABN status="{status}">{abn}</ABN></ABR>'


def make_extract_xml(*records):
    return (
        '<?xml version="1.0"?>\n<ABRExtract>' + "\n".join(records) + "</ABRExtract>\n"
    )


def parse_from_table(frame, bodies):
    rows = (
        {"file_id": file_id, "path": f"bulk/{file_id}.xml", "body": body}
        for file_id, body in bodies.items()
    )
    return register_xml.from_table(frame("landed_files", *rows))


def make_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_records_match_reference_parser(spark, data_dir):
    actual_df = reports.registry_flatten(spark, data_dir)
    expected = by_hand.read_register_rows(data_dir)
    assert actual_df.columns == list(expected[0])
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "report", [reports.register_file_report, reports.csv_export_by_source]
)
def test_file_counts_match_reference_parser(spark, rough_dir, report):
    expected = {}
    for file in by_hand.read_register_files(rough_dir):
        (valid_count, malformed_count), path = by_hand.count_records(
            file["body"]
        ), Path(file["path"])
        status = (
            "error" if file["body"] is None else "damaged" if malformed_count else "ok"
        )
        csv_name = f"{path.parent.name}__{path.stem}.csv"
        expected[file["file_id"]] = (
            file["path"],
            csv_name,
            status,
            valid_count,
            malformed_count,
        )
    actual_df = report(spark, rough_dir)
    assert by_key(actual_df, *actual_df.columns) == expected


def test_parser_uses_first_repeated_element_and_preserves_text(frame):
    fragments_df = parse_from_table(frame, {1: make_extract_xml(FULL_RECORD)}).pieces
    row = (
        register.select_valid_records(register.parse_records(fragments_df))
        .first()
        .asDict()
    )
    assert row == {"file_id": 1, **by_hand.flatten(FULL_RECORD)}
    assert row["legal_name"] == ' Café "A" & B,\\\r\nLtd '
    assert (row["abn"], row["given_name"]) == ("00000000001", "One")
    assert (row["entity_type_label"], row["dgr_from"]) == (None, None)
    assert row["business_names"] == "Shop; Stall"


def test_malformed_record_does_not_affect_adjacent_records(frame):
    # Synthetic corruption: at every position, truncate the record or delete or insert a character.
    rng = random.Random(3)
    mutated_records = []
    for offset in range(5, len(FULL_RECORD)):
        prefix = FULL_RECORD[:offset]
        suffix = FULL_RECORD[offset:]
        mutated_records += [
            prefix,
            prefix + suffix[1:],
            prefix + rng.choice('<&"/') + suffix,
        ]
    bodies = {
        file_id: make_extract_xml(business(7), text, business(8))
        for file_id, text in enumerate(mutated_records)
    }
    files_df, fragments_df = parse_from_table(frame, bodies)
    report_df = register.file_report(register.parse_records(fragments_df), files_df)
    expected = {
        file_id: by_hand.count_records(body) for file_id, body in bodies.items()
    }
    assert by_key(report_df, "file_id", "row_count", "damaged_count") == expected
    assert min(valid_count for valid_count, _ in expected.values()) == 2


def test_folder_export_partitions_by_file_and_tolerates_malformed_input(
    spark, tmp_path, out
):
    # The malformed and undecodable contents are synthetic.
    bulk_files = {
        "1.xml": "\N{BYTE ORDER MARK}"
        + make_extract_xml(FULL_RECORD, "<ABR/>", business(2), business(2)),
        "2.XML": make_extract_xml(business("a & b"), business(3)) + business(4)[:-6],
        "3.xml": "",
        "4.xml": b"\xff\xfe\x00",
        "5.xml.bak": make_extract_xml(business(9)),
    }
    update_files = {
        "new + more/6 é%20.xml": make_extract_xml(business("é"), business(5)).encode(
            "latin-1"
        )
    }
    folders = [
        write_files(tmp_path / "bulk [1]", bulk_files),
        write_files(tmp_path / "update", update_files),
    ]
    version = jobs.export_register(
        register_xml.from_folders(spark, folders, number_in_name), out
    )

    assert by_key(
        version.read("report"), "path", "status", "row_count", "damaged_count"
    ) == {
        "bulk [1]/1.xml": ("ok", 4, 0),
        "bulk [1]/2.XML": ("damaged", 1, 2),
        "bulk [1]/3.xml": ("ok", 0, 0),
        "bulk [1]/4.xml": ("error", 0, 0),
        "update/new + more/6 é%20.xml": ("damaged", 1, 1),
    }
    assert to_multiset(version.read("damaged"), "file_id") == to_multiset(
        [(2,), (2,), (6,)]
    )
    records_df = jobs.read_register_export(spark, out)
    assert to_multiset(records_df, "file_id", "abn") == to_multiset(
        [(1, "00000000001"), (1, None), (1, "2"), (1, "2"), (2, "3"), (6, "5")]
    )
    assert {"file_id": 1, **by_hand.flatten(FULL_RECORD)} in [
        row.asDict() for row in records_df.collect()
    ]

    (part_path,) = Path(version.path("records"), "file_id=1").glob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        assert (
            next(csv.DictReader(csv_file))["legal_name"] == ' Café "A" & B,\\\r\nLtd '
        )


def test_large_file_is_read_in_splits_without_data_loss(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "9973"})
    folder = write_files(
        tmp_path, {"all.xml": make_extract_xml(*map(business, range(3000)))}
    )
    files_df, fragments_df = register_xml.from_folders(spark, [folder])
    parsed_df = register.parse_records(fragments_df)
    assert fragments_df.rdd.getNumPartitions() > 10
    assert to_multiset(register.select_valid_records(parsed_df), "abn") == to_multiset(
        (str(n),) for n in range(3000)
    )
    assert register.file_report(parsed_df, files_df).first().status == "ok"


def make_business_name_record(name):
    return f"<ABR><BusinessName><OrganisationName>{name}</OrganisationName></BusinessName></ABR>"


EDGE_CASE_XML = make_extract_xml(
    *(
        "<!-- <ABR><ABN>1</ABN></ABR> --><?note <ABR/> ?>",
        make_business_name_record(
            "<![CDATA[a <ABR> b </ABR> <!-- <ABN> c]]> é<!-- ]]> -->d"
        ),
        "<ABR><ABN>4</ABN><ABRNote>x</ABRNote></ABR>",
        '<ABR><ABN status="ACT">  </ABN><ASICNumber>&#9;</ASICNumber></ABR >',
        "<ABR><ABN>1<!--c-->3<?p?><![CDATA[5]]></ABN><ASICNumber/> </ABR>",
        f"<!-- {business(6) * 9} -->",
    )
    * 5
)


def test_table_and_split_file_sources_match_reference_parser(
    spark, frame, tmp_path, configure
):
    expected = by_hand.parse_records(EDGE_CASE_XML)
    assert [record["abn"] for record in expected] == [None, "4", "  ", "135"] * 5
    configure({"spark.sql.files.maxPartitionBytes": "257"})
    folder = write_files(
        tmp_path, {"1.xml": EDGE_CASE_XML, "2.xml": EDGE_CASE_XML.encode("utf-16")}
    )
    folder_source = register_xml.from_folders(spark, [folder], number_in_name)
    for _, fragments_df in (
        folder_source,
        parse_from_table(frame, dict.fromkeys((1, 2), EDGE_CASE_XML)),
    ):
        actual_df = register.select_valid_records(register.parse_records(fragments_df))
        assert to_multiset(actual_df) == to_multiset(
            {"file_id": n, **record} for n in (1, 2) for record in expected
        )


def test_each_file_is_decoded_with_its_declared_encoding(spark, tmp_path, out):
    def make_encoded_xml(encoding, codec=None):
        text = f"<?xml version='1.0' encoding='{encoding}'?><R>{make_business_name_record('Café')}</R>"
        return text.encode(codec or encoding)

    valid_encodings = ["iso-8859-1", "windows-1252", "UTF-8", "UTF-16", "UTF-32"]
    bodies = [
        *map(make_encoded_xml, valid_encodings),
        make_encoded_xml("UTF-16", "utf-16-be"),
        make_encoded_xml("nope", "utf-8"),
    ]
    folder = write_files(
        tmp_path / "in", {f"{n}.xml": body for n, body in enumerate(bodies)}
    )
    version = jobs.decode_register(
        register_xml.from_folders(spark, [folder], number_in_name), out
    )
    names = by_key(version.read("records"), "file_id", "business_names")
    assert names == dict.fromkeys(range(6), "Café")
    expected = [
        *((name.upper(), "ok") for name in [*valid_encodings, "UTF-16"]),
        ("NOPE", "error"),
    ]
    assert by_key(version.read("report"), "file_id", "encoding", "status") == dict(
        enumerate(expected)
    )


def test_rerun_overwrites_only_partitions_of_reprocessed_files(spark, frame, out):
    initial_bodies = {
        file_id: make_extract_xml(business(file_id)) for file_id in (1, 2, 3)
    }
    jobs.export_register(parse_from_table(frame, initial_bodies), out)
    rerun_version = jobs.export_register(
        parse_from_table(
            frame, {2: make_extract_xml(business(22)), 3: make_extract_xml()}
        ),
        out,
    )
    assert by_key(jobs.read_register_export(spark, out), "file_id", "abn") == {
        1: "1",
        2: "22",
    }
    assert by_key(rerun_version.read("report"), "file_id", "row_count") == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_current_businesses_match_reference_merge(spark, data_dir):
    expected = by_hand.get_current_businesses(data_dir).values()
    assert to_multiset(reports.register_current_merge(spark, data_dir)) == to_multiset(
        expected
    )


def test_merge_ignores_stale_records_and_is_idempotent_and_atomic(spark, frame, out):
    def read_businesses():
        return by_key(
            Output(spark, out).read("businesses"), "abn", "file_id", "abn_status"
        )

    jobs.merge_register(
        parse_from_table(frame, {1: make_extract_xml(business(1), business(2))}), out
    )
    update_xml = make_extract_xml(
        business(1, "20230101", "CAN"), business(2, "20250101", ""), business(3)
    )
    update_source = parse_from_table(frame, {2: update_xml, 3: None})
    with stopped_at_commit():
        jobs.merge_register(update_source, out)
    assert read_businesses() == {"1": (1, "ACT"), "2": (1, "ACT")}
    for _ in range(2):
        report_df = jobs.merge_register(update_source, out).read("report")
        assert by_key(report_df, "file_id", "status") == {2: "ok", 3: "error"}
        assert read_businesses() == {"1": (1, "ACT"), "2": (2, None), "3": (2, "ACT")}


def test_archive_records_match_reference_parser(spark, data_dir):
    assert to_multiset(reports.registry_zip_extract(spark, data_dir)) == to_multiset(
        by_hand.read_archive_rows(data_dir)
    )


def test_corrupt_members_and_archives_are_skipped_and_reported(spark, tmp_path, out):
    # The corrupt members and archives are synthetic.
    members = {
        "good.xml": make_extract_xml(
            "<Group>" + business(" 01 ") + "</Group>", "<ABR/>"
        ),
        "root.xml": business(2),
        "cut.xml": make_extract_xml(business(3))[:-5],
        "LOUD.XML": make_extract_xml(business(4)),
        "old/nested.xml": make_extract_xml(business(5)),
    }
    archives = {
        "1.zip": make_archive(members),
        "2.zip": make_archive(members)[:40],
        "3.zip": make_archive({"a.xml": make_extract_xml(business("right"))}).replace(
            b"right", b"wrong"
        ),
    }
    version = jobs.export_archives(
        spark, write_files(tmp_path / "in", archives), out, number_in_name
    )
    assert to_multiset(jobs.read_archive_export(spark, out)) == to_multiset(
        [(1, "good.xml", " 01 ", "", "", "", ""), (1, "good.xml", "", "", "", "", "")]
    )
    failures = by_key(version.read("broken"), "path", "member")
    assert failures == {"1.zip": "cut.xml", "2.zip": None, "3.zip": "a.xml"}


def get_participant_abns(data_dir):
    return set(
        run_sql(data_dir, load_sql_statement("participant_flatten"))["abn"].to_pylist()
    )


def test_adoption_matches_reference_implementation(spark, data_dir):
    participant_abns = get_participant_abns(data_dir)
    groups = defaultdict(list)
    for abn, row in by_hand.get_current_businesses(data_dir).items():
        if row["abn_status"] == "ACT":
            key = (row["state"] or "unknown", row["entity_type_code"] or "unknown")
            groups[key].append(abn in participant_abns)
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in groups.items()
    ]
    assert to_multiset(reports.network_adoption(spark, data_dir)) == to_multiset(
        expected
    )


def test_tag_actions_match_reference_implementation(spark, data_dir):
    participant_abns = get_participant_abns(data_dir)
    businesses = by_hand.get_current_businesses(data_dir)
    labels = run_sql(data_dir, load_sql_statement("partner_labels")).to_pylist()
    existing_tags = {(row["id"], row["tag"]) for row in labels}
    actions = {(True, False): "add", (False, True): "remove"}
    expected = []
    for partner in read_stored_rows(data_dir, "partners"):
        partner_id = partner["id"]
        abn = partner["sanitized_vat"]
        status = businesses.get(abn, {}).get("abn_status")
        inactive_action = actions.get(
            (status != "ACT", (partner_id, "ABN Not Active") in existing_tags), "keep"
        )
        network_action = actions.get(
            (
                abn in participant_abns,
                (partner_id, "Peppol Registered") in existing_tags,
            ),
            "keep",
        )
        if abn is not None:
            expected.append(
                (
                    partner_id,
                    abn,
                    status,
                    abn in participant_abns,
                    inactive_action,
                    network_action,
                )
            )
    assert to_multiset(reports.vendor_tag_refresh(spark, data_dir)) == to_multiset(
        expected
    )


def test_exposure_matches_reference_implementation(spark, data_dir):
    cancellation_dates = {
        abn: datetime.strptime(row["abn_from"], "%Y%m%d")
        for abn, row in by_hand.get_current_businesses(data_dir).items()
        if row["abn_status"] == "CAN" and row["abn_from"]
    }
    invoices = {row["id"]: row for row in read_stored_rows(data_dir, "invoices")}
    groups = defaultdict(Counter)
    for row in run_sql(data_dir, load_sql_statement("addressed_messages")).to_pylist():
        cancelled_at = cancellation_dates.get(row["sender_abn"])
        invoice = invoices.get(row["attached_invoice_id"])
        sent_at = row["event_utc"] if row["message_state"] == "ACCEPTED" else None
        if cancelled_at and invoice and sent_at and sent_at >= cancelled_at:
            currency = invoice["currency_code"] or "unknown"
            key = (
                row["legal_entity_id"],
                row["sender_abn"],
                currency,
                cancelled_at.date(),
            )
            groups[key][invoice["id"]] += 1

    def sum_amounts(invoice_ids):
        amounts = [
            invoices[invoice_id]["total_invoice_amount"] for invoice_id in invoice_ids
        ]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        return sum(non_null_amounts) if non_null_amounts else None

    expected = [
        (*key, counts.total(), len(counts), sum_amounts(counts))
        for key, counts in groups.items()
    ]
    assert to_multiset(
        reports.inactive_sender_exposure(spark, data_dir)
    ) == to_multiset(expected)


def test_exposure_ignores_invalid_cancellation_dates(spark, frame):
    dates = ["20240229", "20230229", "2024021", "2024-1-1", "202402290", None]
    businesses_df = spark.createDataFrame(
        [(str(abn), "CAN", abn_from) for abn, abn_from in enumerate(dates)],
        ["abn", "abn_status", "abn_from"],
    )
    defaults = {
        "legal_entity_id": 1,
        "message_state": "ACCEPTED",
        "attached_invoice_id": 1,
    }
    messages = [
        {
            **defaults,
            "sender_value": str(abn),
            "created_date_time": datetime(2024, 2, 29),
        }
        for abn in range(len(dates))
    ]
    exposure_df = register.inactive_sender_exposure(
        frame("messages", *messages), frame("invoices", {"id": 1}), businesses_df
    )
    assert by_key(exposure_df, "sender_abn", "cancelled_on") == {"0": date(2024, 2, 29)}


def test_participants_are_deduplicated_and_unregistered_abn_is_inactive(spark, tables):
    participants = [{"participantID": {"value": f"0151:{abn}"}} for abn in (1, 1, 2, 9)]
    extract_xml = make_extract_xml(
        business(1), business(2, status="CAN"), business(3), "<ABR/>"
    )
    feeds = {
        "register": extract_xml,
        "participant": json.dumps({"matches": participants}),
    }
    vendors = [
        ("1", ["lapsed", None]),
        ("1", None),
        ("2", ["lapsed"]),
        ("01", []),
        (None, []),
    ]
    inputs = tables(
        landed_files=[
            {
                "file_id": file_id,
                "feed": feed,
                "path": "a.xml",
                "is_dir": False,
                "body": body,
            }
            for file_id, (feed, body) in enumerate(feeds.items())
        ],
        lookups=[
            {"kind": "tag", "code": "lapsed", "name": '{"en_AU": "ABN Not Active"}'}
        ],
        partners=[
            {"id": partner_id, "sanitized_vat": abn, "tag_codes": codes}
            for partner_id, (abn, codes) in enumerate(vendors)
        ],
    )
    adoption_df = reports.network_adoption(spark, inputs.folder)
    assert to_multiset(adoption_df) == to_multiset([("unknown", "unknown", 2, 1, 0.5)])
    actions_df = reports.vendor_tag_refresh(spark, inputs.folder)
    assert by_key(
        actions_df, "partner_id", "inactive_tag_action", "network_tag_action"
    ) == {
        0: ("remove", "add"),
        1: ("keep", "add"),
        2: ("keep", "add"),
        3: ("add", "keep"),
    }
