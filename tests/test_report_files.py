"""The report jobs write the files their readers expect: previews, pipe exports, indexed CSV, text lines.

The incident rows written here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from blotter.plans import reports

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,"
          "District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location")


def _row(i, year, ptype, desc, arrest):
    return (f'{i},ZZ{i:06d},03/14/{year} 09:05:00 PM,012XX N SAMPLE AVE,042A,{ptype},"{desc}","PARK, PUBLIC",'
            f'{arrest},false,0412,004,7,46,08B,1170000,1880000,{year},03/21/{year} 04:00:00 PM,41.8,-87.6,"(41.8, -87.6)"')


def _extract(folder):
    rows = [_row(1, 2015, "THEFT", "UNLAWFUL FIREARM", "true"), _row(2, 2015, "THEFT|X", 'SAY ""HI""', "false"),
            _row(3, 2016, "ARSON", "HANDGUN", "true"), _row(4, 2016, "THEFT", "FIREARM, OTHER", "false")]
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "\n" + "\n".join(rows) + "\n")
    return path


def _read(folder):
    files = sorted(f for f in glob.glob(os.path.join(folder, "part-*")))
    assert len(files) == 1
    with open(files[0]) as fh:
        return fh.read().splitlines()


def test_count_report_preview_and_pipe_export(spark, scratch):
    src = _extract(scratch)
    reports.run_count_by_column_report(spark, src, "primary_type", os.path.join(scratch, "p"), os.path.join(scratch, "e"))
    export = _read(os.path.join(scratch, "e"))
    assert export == ["THEFT|2", "ARSON|1", '"THEFT|X"|1']
    preview = _read(os.path.join(scratch, "p"))
    assert preview[1].startswith("|primary_type") and len(preview) == 3 + 3 + 1


def test_firearm_report_lines_and_indexed_csv(spark, scratch):
    src = _extract(scratch)
    reports.run_firearm_counts_report(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert _read(os.path.join(scratch, "t")) == ["2015,1", "2016,1"]
    assert _read(os.path.join(scratch, "c")) == [",Year,Count", "0,2015,1", "1,2016,1"]


def test_arrest_report_all_years(spark, scratch):
    src = _extract(scratch)
    reports.run_arrest_report(spark, src, "all", os.path.join(scratch, "t"), os.path.join(scratch, "c"), os.path.join(scratch, "r"))
    assert _read(os.path.join(scratch, "t")) == [
        "Number of Arrests from year 2015", " Arrest = TRUE -> 1", " Arrest = FALSE -> 1",
        "Number of Arrests from year 2016", " Arrest = TRUE -> 1", " Arrest = FALSE -> 1",
    ]
    assert _read(os.path.join(scratch, "c")) == [",year,YES,NO", "0,2015,1,1", "1,2016,1,1"]
    assert _read(os.path.join(scratch, "r")) == [",year,percentage", "0,2015,50.0", "1,2016,50.0"]


def test_command_line_count_report(spark, scratch):
    from blotter.cli import main

    src = _extract(scratch)
    main(["count", src, "year", os.path.join(scratch, "p"), os.path.join(scratch, "e")])
    assert _read(os.path.join(scratch, "e")) == ["2015|2", "2016|2"]


def test_count_report_takes_header_names_and_several_keys(spark, scratch):
    from blotter.cli import main

    main(["count", _extract(scratch), "Year,Primary Type", os.path.join(scratch, "p"), os.path.join(scratch, "e"), "--ascending"])
    assert _read(os.path.join(scratch, "e")) == ["2015|THEFT|1", '2015|"THEFT|X"|1', "2016|ARSON|1", "2016|THEFT|1"]


def test_years_ago_report(spark, scratch):
    preview, export = os.path.join(scratch, "p"), os.path.join(scratch, "e")
    reports.run_incidents_years_ago_report(spark, _extract(scratch), preview, export, years_back=4, as_of="2020-02-29")
    assert len(_read(preview)) == 3 + 2 + 1
    lines = [line for f in glob.glob(os.path.join(export, "part-*")) for line in open(f)]
    assert sorted(line.split("|")[0] for line in lines) == ["3", "4"]


def test_arrest_report_of_one_year(spark, scratch):
    reports.run_arrest_report(spark, _extract(scratch), 2016, os.path.join(scratch, "t"))
    assert _read(os.path.join(scratch, "t")) == ["Number of Arrests from year 2016", " Arrest = TRUE -> 1", " Arrest = FALSE -> 1"]


def test_files_of_a_folder_are_read_by_name(spark, scratch):
    from blotter.sources.incidents import read_incidents

    files = {
        "a.csv": "ID,Case Number,Primary Type,Year\n1,ZZ1,THEFT,2015\n",
        "b.csv": "year,primary_type,case_number,id\n2016,ARSON,ZZ2,2\n",
        "c.csv": "PrimaryType,ID\nASSAULT,3\n",
        "d.csv": "ID,Case Number,Primary Type,Year\n4,ZZ4,THEFT,2017\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    found = read_incidents(spark, scratch).select("id", "case_number", "primary_type", "year").orderBy("id").collect()
    assert list(map(tuple, found)) == [(1, "ZZ1", "THEFT", 2015), (2, "ZZ2", "ARSON", 2016), (3, None, "ASSAULT", None), (4, "ZZ4", "THEFT", 2017)]


def test_large_files_in_many_splits_are_read_by_name(spark, scratch):
    from blotter.sources.incidents import read_incidents

    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("\nID,Case Number,Year\n" + "".join(f"{i},A{i},2015\n" for i in range(3000)))
    with open(os.path.join(scratch, "b.csv"), "w") as file:
        file.write("year,id,case_number\n" + "".join(f"2016,{i},B{i}\n" for i in range(3000, 6000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    found = read_incidents(session, scratch)
    assert found.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.select("id", "case_number", "year").collect())) == [(i, f"{'AB'[i // 3000]}{i}", 2015 + i // 3000) for i in range(6000)]


def test_model_job_reports_scores_and_saves_codes(spark, sf001, scratch):
    from pyspark.ml import PipelineModel

    from blotter.plans.models import run_model_job

    src = os.path.join(sf001, "incidents.parquet")
    out = os.path.join(scratch, "m")
    row = run_model_job(spark, src, "type", "naive_bayes", out).collect()[0]
    assert 0.0 <= row.weighted_f1 <= 1.0 and 0.0 <= row.accuracy <= 1.0
    assert PipelineModel.load(os.path.join(out, "model")) is not None
    assert spark.read.parquet(os.path.join(out, "codes", "district")).count() > 0
    labels = spark.read.parquet(os.path.join(out, "labels")).orderBy("label_index").collect()
    assert [r.label_index for r in labels] == list(range(len(labels)))
