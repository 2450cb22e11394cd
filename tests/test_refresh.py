"""The full refresh on a landing folder written by the test: a rerun doubles raw but not gold.

All rows are made up for the test (the same hand-sized racing fixture as the golden test).
"""

from __future__ import annotations

import os
from collections import Counter

from stratal.operators import windows
from stratal.plans.racing.jobs import fresh_layers
from stratal.plans.racing.refresh import build_silver, refresh
from stratal.sources import store

FILES = {
    "drivers.1.csv": "driverId,forename,surname,nationality\n1,Ada,Stone,Highland\n2,Jo,Annlee,Boreal\n"
                     "3,JoAnn,lee,Boreal\n4,Kit,Reed,\n",
    "drivers.2.csv": "driverId,forename,surname,nationality\n5,Max,Vale,Coastal\n6,Ada,Stone,Highland\n"
                     "7,Eli,Frost,Highland\n",
    "constructors.csv": "constructorId,name,nationality\n1,Arrow,Highland\n2,Bolt,Boreal\n3,Comet,\\N\n",
    "circuits.csv": 'circuitId,name,location,country\n1,North Ring,"Åby, East",Norland\n2,South Loop,,Sudland\n',
    "races.csv": "raceId,circuitId,date,name\n1,1,2020-03-01,Spring GP\n2,2,2020-09-06,Autumn GP\n"
                 "3,1,2021-03-07,Spring GP\n4,2,2021-09-05,Autumn GP\n",
    "results.csv": "resultId,raceId,driverId,constructorId,position\n1,1,1,1,1\n1,1,1,1,1\n2,1,2,2,2\n"
                   "3,1,5,3,\\N\n4,2,2,2,1\n5,2,1,1,\n6,2,4,3,2\n7,3,6,1,1\n8,3,3,2,2\n9,3,99,1,3\n"
                   "10,4,7,1,1\n11,4,3,2,\\N\n",
    "qualifying.csv": "qualifyId,raceId,driverId,position\n1,1,1,1\n2,1,2,2\n3,2,2,1\n4,2,1,\n5,3,3,1\n",
    "status.json": '{"statusId": 1, "status": "Finished"}\n{"statusId": 2, "status": "+1 Lap"}\n',
    "notes.txt": "not a feed\n",
}


def _landing(tmp_dir: str) -> str:
    for name, text in FILES.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return tmp_dir


def _gold(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_is_built_by_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    layers = fresh_layers(spark)
    store.overwrite(spark.range(4000).selectExpr("id AS resultId", "'1' AS position"), layers.bronze, "results")
    build_silver(spark, layers)
    silver = store.read(spark, layers.silver, "results")
    assert silver.count() == 4000 and len(silver.inputFiles()) > 200
