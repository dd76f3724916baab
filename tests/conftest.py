import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("trialflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialflow-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="trialflow-test-")


def pages_df(spark, pages):
    """A registry_pages-shaped DataFrame from ``{page_file: [study, ...]}`` (or raw text)."""
    rows = [(name, body if isinstance(body, str) else json.dumps(body, indent=2)) for name, body in pages.items()]
    return spark.createDataFrame(rows, "page_file string, body string")


def study(nct_id, status=None, phases=None, start=None, completion=None, enrollment=None, interventions=None,
          lead=None, collaborators=None, conditions=None, sites=None, **extra):
    """A study object in the registry's JSON layout; ``None`` arguments leave keys out."""
    ps = {}
    if nct_id is not None:
        ps["identificationModule"] = {"nctId": nct_id, "briefTitle": f"Title {nct_id}"}
    status_module = {}
    if status is not None:
        status_module["overallStatus"] = status
    if start is not None:
        status_module["startDateStruct"] = {"date": start}
    if completion is not None:
        status_module["completionDateStruct"] = {"date": completion}
    if status_module:
        ps["statusModule"] = status_module
    design = {}
    if phases is not None:
        design["phases"] = phases
    if enrollment is not None:
        design["enrollmentInfo"] = {"count": enrollment}
    if design:
        ps["designModule"] = design
    if interventions is not None:
        ps["armsInterventionsModule"] = {"interventions": [{"type": t, "name": f"iv {t}"} for t in interventions]}
    sc = {}
    if lead is not None:
        sc["leadSponsor"] = {"name": lead[0], **({"class": lead[1]} if lead[1] is not None else {})}
    if collaborators is not None:
        sc["collaborators"] = [{"name": n, **({"class": c} if c is not None else {})} for n, c in collaborators]
    if sc:
        ps["sponsorCollaboratorsModule"] = sc
    if conditions is not None:
        ps["conditionsModule"] = {"conditions": conditions}
    if sites is not None:
        ps["contactsLocationsModule"] = {
            "locations": [{"facility": f"Site {i}", "country": c, **({"state": s} if s is not None else {})}
                          for i, (c, s) in enumerate(sites)]
        }
    out = {"protocolSection": ps}
    out.update(extra)
    return out
