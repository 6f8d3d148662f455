import json

from songwire.storage.journal import Journal

SCHEMA = "number INT"


def add(journal: Journal, numbers: range) -> None:
    for number in numbers:
        journal.add(json.dumps({"number": number}))


def collect_numbers(entries) -> list[int]:
    return sorted(row.number for row in entries.collect())


def test_empty_journal_returns_no_rows(spark, tmp_path):
    assert collect_numbers(Journal(spark, str(tmp_path / "log")).read(SCHEMA)) == []


def test_compacts_old_entries_without_loss_or_duplicates(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), fold_every=10)
    add(journal, range(43))
    assert collect_numbers(journal.read(SCHEMA)) == list(range(43))
    assert len(list(tmp_path.glob("*.json"))) == 4
    assert len(list(tmp_path.glob("*/*.json"))) == 13


def test_snapshot_remains_readable_after_next_compaction(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), fold_every=4)
    add(journal, range(3))
    snapshot = journal.read(SCHEMA)
    add(journal, range(3, 7))
    assert collect_numbers(snapshot) == [0, 1, 2]


def test_restart_preserves_uncompacted_entries(spark, tmp_path):
    add(Journal(spark, str(tmp_path), fold_every=3), range(2))
    restarted = Journal(spark, str(tmp_path), fold_every=3)
    add(restarted, range(2, 12))
    assert collect_numbers(restarted.read(SCHEMA)) == list(range(12))
