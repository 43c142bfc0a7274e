"""Reading passenger CSV exports: quoting, missing fields, header checks and a round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from steerage.sources.csv_files import  read_passenger_csv

# Made-up rows in the export format: a quoted comma, doubled quotes, empty fields.
SAMPLE = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
    '1,0,3,"Tarnwick, Mr. Edric Lowell",male,22,1,0,ZQ 40417,9.5,,S\n'
    '2,1,1,"Ostermoor, Mrs. Hale Quill (Wilda Fenn ""Wren"" Sable)",female,,1,0,PC 9900417,64.125,C85,\n'
)


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_quoting_and_missing_fields(spark):
    folder = tempfile.mkdtemp(prefix="steerage-csv-")
    rows = read_passenger_csv(spark, write(folder, "train.csv", SAMPLE)).orderBy("passenger_id").collect()
    assert rows[0]["name"] == "Tarnwick, Mr. Edric Lowell" and rows[0]["cabin"] is None and rows[0]["age"] == 22.0
    assert rows[1]["name"] == 'Ostermoor, Mrs. Hale Quill (Wilda Fenn "Wren" Sable)'
    assert rows[1]["age"] is None and rows[1]["embarked"] is None and rows[1]["fare"] == pytest.approx(64.125)


def test_wrong_header_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="steerage-csv-")
    path = write(folder, "train.csv", SAMPLE.replace("SibSp", "Siblings", 1))
    with pytest.raises(Exception):
        read_passenger_csv(spark, path).collect()


def test_files_may_order_their_columns_differently(spark):
    folder = tempfile.mkdtemp(prefix="steerage-csv-")
    write(folder, "a.csv", SAMPLE)
    # Made up for the test: texts that look like missing values, outer blanks, a backslash and a line break.
    write(folder, "b.csv", "Name,Sex,Embarked,Cabin,Fare,Ticket,Parch,SibSp,Age,Pclass,Survived,PassengerId\n"
                           '"  Quarn, Mr. O\\\nNeld ",NA,null,"",0.1,T 1,0,0,,2,0,3\n')
    rows = {r["passenger_id"]: r for r in read_passenger_csv(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3] and rows[1]["fare"] == 9.5
    odd = rows[3]
    assert odd["name"] == "  Quarn, Mr. O\\\nNeld " and (odd["sex"], odd["embarked"]) == ("NA", "null")
    assert odd["cabin"] is None and odd["age"] is None and odd["fare"] == 0.1 and odd["pclass"] == 2
