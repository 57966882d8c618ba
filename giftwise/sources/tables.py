"""Declared schemas of the input tables, and table reads and writes.

Every input is read with an explicit schema so that a changed export fails
loudly instead of silently changing types, and so that Spark prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MUTATION_LINES = (
    "struct<cMutatieListRegel: array<struct<BedragInvoer: string, TegenrekeningCode: string>>>"
)

SCHEMAS: dict[str, str] = {
    # one legacy contact
    "relations": (
        "relatienr string, tit string, na2 string, hisn string, na1 string, voornaam string, "
        "tav string, inforegel string, ad1 string, huisnr string, pos string, pla string, "
        "lan string, cod string, bdat date, mutd date, opc string"
    ),
    # contact x key type x slot: phones, e-mail addresses, bank accounts
    "relation_keys": (
        "relatienr string, sleutelcd string, sleutelwrd string, volgnummer int, "
        "generiek int, codebalk string, informatie string"
    ),
    "code_rows": "tabelnr string, waarde string, omschrijv string",
    "value_maps": "map_name string, old string, new string",
    "editors": "opc string, contact_id bigint, voornaam string, hisn string, na1 string",
    "note_headers": "bestnummer string, sleutel string, opc string, bdat date, mutd date",
    "note_files": "path string, content binary",
    "journal_lines": (
        "dagboek string, boekdatum date, boekstuk string, rekening string, kostenpl string, "
        "deb_cred string, currency string, bedrag decimal(18,2), bedragvv decimal(18,2), "
        "omschrijv string, document string, doc_regel string, periode string, subadmin string, "
        "verwerkt string, autoboek string, doc_totaal decimal(18,2), tot_deb decimal(18,2), "
        "tot_cre decimal(18,2), opc string, bdat date, mutd date, tijd string, relatienr string, "
        "project string, aant_dr string, fondsboek string, banknummer string, bankinfo string, "
        "factuurgrp string, bewerking string, betaalwyze string, bankcode string, storno string"
    ),
    "policies": (
        "relatienr string, p01n int, p04 date, p07 int, p08 decimal(18,2), tekendatum date, "
        "vervalper string, banknummer string, omschrijv string, verwijderd int"
    ),
    "bank_mutations": (
        "mutation_id bigint, Soort string, Datum string, Omschrijving string, "
        f"MutatieRegels {MUTATION_LINES}"
    ),
    "next_mutations": (
        "mutation_id bigint, Soort string, Datum string, Omschrijving string, "
        f"MutatieRegels {MUTATION_LINES}"
    ),
    "crm_contacts": "id bigint, contact_type string, created_date date, modified_date date",
    "crm_log": (
        "entity_table string, entity_id bigint, data string, modified_id bigint, "
        "modified_date timestamp_ntz"
    ),
}


def table_path(source: str, name: str) -> str:
    """Location of a table under a source folder: the file or folder `<name>.parquet`."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


class Tables:
    """Lazy accessor for the input tables of one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source, name)


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Materialise a table as Parquet. `overwrite` fully refreshes it, `append` adds rows."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_snapshot(df: DataFrame, snapshots: str, version: str) -> str:
    """Write the next snapshot of a table to a new folder and return its path.

    Tables are never overwritten while they are read: each run writes
    `<snapshots>/<version>` and later steps read that folder.
    """
    target = os.path.join(snapshots, version)
    df.write.mode("errorifexists").parquet(target)
    return target
