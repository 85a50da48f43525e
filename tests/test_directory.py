from __future__ import annotations

import json
from pathlib import Path

import pytest

from duebook.jobs.directory import archive_orphans, get_directory, reconcile_users
from duebook.operators.directory import reconcile_directory
from tests.support import to_multiset, by_key

CONFIGS = [
    {
        "id": 1,
        "kind": "ldap_config",
        "deactivate_attribute": "locked",
        "snapshot_complete": True,
    },
    {"id": 2, "kind": "ldap_config", "snapshot_complete": False},
]


def make_user(user_id, **overrides):
    ldap_fields = {
        "ldap_config_id": 1,
        "ldap_dn": f"uid={user_id},ou=Équipe",
        "user_source": "ldap",
    }
    return {"id": user_id, "kind": "user", "active": True, **ldap_fields, **overrides}


def make_directory_entry(user_id, groups=None, entry_id=None, **attributes):
    ldap_fields = {
        "ldap_config_id": 1,
        "ldap_dn": f"UID={user_id},OU=éQUIPE",
        "group_dns": groups,
    }
    return {
        "id": entry_id or 100 + user_id,
        "kind": "entry",
        "attributes": json.dumps(attributes),
        **ldap_fields,
    }


def get_discrepancies(inputs, **options):
    results = reconcile_directory(
        inputs.identities("user"), get_directory(inputs), **options
    )
    return by_key(results, "user_id", "discrepancies.field")


def test_reports_discrepancy_when_active_equals_disabled_flag(tables):
    identities = [make_user(1), make_user(2), make_user(3), make_user(4, active=None)]
    identities += [
        make_directory_entry(1, locked="true"),
        make_directory_entry(2, locked="FALSE"),
        make_directory_entry(3),
        make_directory_entry(4, locked="False"),
    ]
    assert get_discrepancies(tables(identities=identities, lookups=CONFIGS)) == {
        1: ["active"],
        2: [],
        3: [],
        4: ["active"],
    }


def test_groups_and_fields_are_compared_as_sets_against_first_entry(tables):
    identities = [
        make_user(
            1, group_dns=["cn=b", "cn=a", "", None, "cn=a"], name="Kim", login="kim"
        ),
        make_directory_entry(1, ["CN=A", "cn=b"], cn=["Kim", "Kim"], uid="kim"),
        make_directory_entry(1, entry_id=999),
        make_user(2, group_dns=["cn=a"], name="Lee", login="lee"),
        make_directory_entry(2, cn=["Lee", "L."], uid="Lee"),
    ]
    assert get_discrepancies(tables(identities=identities, lookups=CONFIGS)) == {
        1: [],
        2: ["groups", "login", "name"],
    }


def test_field_map_accepts_array_fields_and_rejects_unknown_fields(tables, out):
    identities = [
        make_user(1, group_dns=["a", "b"]),
        make_directory_entry(1, ["a", "b"], memberOf=["b"]),
    ]
    inputs = tables(identities=identities, lookups=CONFIGS)
    assert get_discrepancies(inputs, field_map={"group_dns": "memberOf"}) == {
        1: ["group_dns"]
    }
    with pytest.raises(ValueError, match="shoe_size"):
        reconcile_users(
            inputs.identities("user"), get_directory(inputs), out, {"shoe_size": "size"}
        )
    assert not Path(out).exists()


def test_successful_sync_clears_discrepancies_and_leaves_unchecked_users_unchanged(
    tables, out
):
    users = [
        make_user(1, name="Kim"),
        make_user(2, ldap_config_id=2),
        make_user(3, ldap_dn=""),
    ]
    complete_configs = [{**config, "snapshot_complete": True} for config in CONFIGS]
    initial_inputs = tables(
        identities=[*users, make_directory_entry(1, cn="Kym")], lookups=complete_configs
    )
    first_result = reconcile_users(
        initial_inputs.identities("user"), get_directory(initial_inputs), out
    ).read("users")
    assert by_key(first_result, "id", "sync_status", "sync_discrepancies") == {
        1: ("failed", [("name", ["Kim"], ["Kym"])]),
        2: ("failed", []),
        3: (None, None),
    }
    updated_inputs = tables(
        identities=[make_directory_entry(1, cn="Kim")], lookups=CONFIGS
    )
    second_result = reconcile_users(
        first_result, get_directory(updated_inputs), out
    ).read("users")
    assert by_key(second_result, "id", "sync_status", "sync_discrepancies") == {
        1: ("success", []),
        2: ("failed", []),
        3: (None, None),
    }


def test_archiving_requires_complete_snapshot_and_is_idempotent(tables, out):
    inputs = tables(
        identities=[
            make_user(1, login="gone", partner_id=7),
            make_user(2, partner_id=7),
            make_user(3, partner_id=8, ldap_config_id=2),
            make_directory_entry(2),
        ],
        partners=[{"id": 7, "active": True}, {"id": 8, "active": True}, {"id": 9}],
        lookups=CONFIGS,
    )
    snapshot = get_directory(inputs)
    first_run = archive_orphans(
        inputs.identities("user"), inputs.partners, snapshot, out
    )
    assert to_multiset(first_run.read("archived_logins")) == to_multiset([(1, "gone")])
    assert by_key(first_run.read("users"), "id", "active", "user_source") == {
        1: (False, "local"),
        2: (True, "ldap"),
        3: (True, "ldap"),
    }
    assert by_key(first_run.read("partners"), "id", "active") == {
        7: False,
        8: True,
        9: None,
    }
    second_run = archive_orphans(
        first_run.read("users"), first_run.read("partners"), snapshot, out
    )
    assert second_run.read("archived_logins").isEmpty()
