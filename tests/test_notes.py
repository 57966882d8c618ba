"""Note bodies from loose files and zip archives, and the notes, note log and orphan report built on them.

The note files below are made up for the test.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from giftwise.plans import history as jobs
from giftwise.sources import notes as nt

from .compare import assert_same
from .conftest import data_dir


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


FILES = [
    ("/notes/NT000045.VNB", b"Br\x89ve klant, zie \\'brief\\' en C:\\map\r\nregel twee   "),
    ("/notes/NT000043.VNB", b""),
    ("/notes/readme.txt", b"not a note"),
    ("/notes/NT000044.VNB", b"   "),
    ("/notes/old/NOTES1.ZIP", _zip({"NT000007.VNB": b"uit archief \x82\x87", "INDEX.TXT": b"index", "NOTITIE.DBT": b"x",
                                    "NT12345.VNB": b"groot nummer", "sub/NT000042.VNB": b"ouder"})),
    ("/notes/NT000042.VNB", b"nieuwer, maar het archiefpad sorteert later"),
    ("/notes/old/NOTES2.zip", _zip({"NT000007.VNB": b"laatste versie", "NT000099.VNB": b"overgeslagen"})),
]


def expected_bodies(exclude=()):
    found: dict[int, tuple[str, str, str]] = {}

    def add(path, member, name, data):
        if name in exclude or not (name.startswith("NT") and "." in name and name[2:name.index(".")].isdigit()):
            return
        n = int(name[2:name.index(".")])
        body = data.decode("cp437").replace("\\'", "'").rstrip(" ")
        if n not in found or (path, member) > found[n][:2]:
            found[n] = (path, member, body)

    for path, data in FILES:
        if path.lower().endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(data)) as z:
                for info in z.infolist():
                    name = info.filename.rsplit("/", 1)[-1]
                    add(path, name, name, z.read(info))
        else:
            add(path, "", path.rsplit("/", 1)[-1], data)
    out = {n: v[2] for n, v in found.items()}
    out[0] = "eerste notitie"
    return out


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "path string, content binary")


def test_bodies_round_trip(files):
    got = {r.id: r.notitie for r in nt.ingest_notes(files).collect()}
    assert got == expected_bodies()
    assert got[45] == "Brëve klant, zie 'brief' en C:\\map\r\nregel twee"
    assert got[42] == "ouder"  # the archive's path sorts after the loose file's
    assert got[43] == "" and got[44] == ""
    assert got[7] == "laatste versie" and got[12345] == "groot nummer"


def test_excluded_members_are_skipped(files):
    got = {r.id: r.notitie for r in nt.ingest_notes(files, exclude=["NT000099.VNB", "NT000043.VNB"]).collect()}
    assert got == expected_bodies(exclude=("NT000099.VNB", "NT000043.VNB"))
    assert 99 not in got and 43 not in got


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stages(request, spark, tmp_path_factory):
    source = data_dir(request.param)
    s = jobs.HistoryStages(spark, source)
    folder = tmp_path_factory.mktemp(f"notes-{request.param}")
    views = {"note_bodies": str(folder / "bodies"), "crm_contact_ids": str(folder / "ids")}
    s.note_bodies.write.parquet(views["note_bodies"])
    s.crm_reloaded.select("id").write.parquet(views["crm_contact_ids"])
    assert os.path.isdir(views["note_bodies"])
    return spark, source, views


def test_notes_match_sql(stages):
    spark, source, views = stages
    assert_same(jobs.build_notes(spark, source), jobs.BUILD_NOTES_SQL, source, views)


def test_note_log_matches_sql(stages):
    spark, source, views = stages
    assert_same(jobs.build_note_log(spark, source), jobs.BUILD_NOTE_LOG_SQL, source, views)


def test_orphan_report_matches_sql(stages):
    spark, source, views = stages
    assert_same(jobs.orphan_notes_report(spark, source), jobs.ORPHAN_NOTES_SQL, source, views)
