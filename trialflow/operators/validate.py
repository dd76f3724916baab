"""Study validation: which studies may reach the registry tables, and why not.

Checks are column expressions over the study VARIANT, so a bad value isolates
only its own study.  The first failing rule gives the reason:

* ``not_object``: the array element is not a JSON object;
* ``missing_id``: ``nctId`` is not a string of at least one character;
* ``bad_type``: a field the load reads has the wrong JSON type;
* ``too_long``: a value exceeds its column's length limit.

An explicit JSON null counts as an absent value everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.functions.scalars import clean_sponsor_name, highest_phase
from trialflow.schemas import PROTOCOL_SECTION_DDL

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Column length limits (characters) of the registry tables.
LIMITS = {
    "nct_id": 20,
    "overall_status": 50,
    "study_type": 50,
    "phase": 50,
    "intervention_type": 50,
    "sponsor_name": 500,
    "sponsor_class": 50,
    "condition_name": 500,
    "city": 200,
    "state": 200,
    "country": 100,
    "site_status": 50,
}


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


# Type names of ``schema_of_variant`` for each JSON kind a field may hold.
_SCALAR_TYPES = {"STRING": ["STRING"], "BOOLEAN": ["BOOLEAN"]}


def _scalar_ok(x: Column, kind: str) -> Column:
    """True when scalar ``x`` is absent, JSON null, or of ``kind``."""
    return F.coalesce(F.schema_of_variant(x).isin("VOID", *_SCALAR_TYPES[kind]), F.lit(True))


def _object_ok(x: Column) -> Column:
    """True when ``x`` is absent, JSON null, or an object.

    A cast to an empty struct only checks the value's kind; unlike
    ``schema_of_variant`` or a cast to a map it does not walk or copy the nested
    value.
    """
    return x.isNull() | F.is_variant_null(x) | F.try_variant_get(x, "$", "struct<>").isNotNull()


def _plain(text: Column) -> Column:
    """True when ``text``, cast from a JSON value, is null or can only come from a string.

    The cast writes other values as JSON, which starts with one of a few characters.
    """
    return F.coalesce(~F.substring(text, 1, 1).isin(*"-0123456789tfn[{"), F.lit(True))


def _array_ok(x: Column, element_ok) -> Column:
    """True when ``x`` is absent/null, or an array whose elements pass."""
    arr = F.try_variant_get(x, "$", "array<variant>")
    return x.isNull() | F.is_variant_null(x) | F.coalesce(F.forall(arr, element_ok), F.lit(False))


def _string_or_null(e: Column) -> Column:
    return _scalar_ok(e, "STRING")


def _object_with_strings(*fields: str):
    def check(e: Column) -> Column:
        ok = _object_ok(e)
        for f in fields:
            ok = ok & _scalar_ok(_at(e, f"$.{f}"), "STRING")
        return ok

    return check


def _plain_fields(*fields: str):
    def check(e: Column) -> Column:
        ok = e.isNotNull()
        for f in fields:
            ok = ok & _plain(e[f])
        return ok

    return check


def _whole_int(x: Column) -> Column:
    """True when ``x`` is absent/null, or a JSON number with no fraction in int range."""
    t = F.schema_of_variant(x)
    d = F.try_variant_get(x, "$", "decimal(38,10)")
    number = ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")
    whole = number & d.isNotNull() & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
    return x.isNull() | F.is_variant_null(x) | F.coalesce(whole, F.lit(False))


def type_errors(study: Column, typed: Column) -> Column:
    """True when some field the load reads has the wrong JSON type.

    ``typed`` is the study's protocol section cast to its struct.  The cast is lenient, but most of
    its values show that the JSON had the right type.  Only the others are looked up in ``study``,
    since every look-up copies the value it finds.
    """
    ps = "$.protocolSection"
    objects = [
        "identificationModule",
        "statusModule",
        "statusModule.startDateStruct",
        "statusModule.completionDateStruct",
        "statusModule.primaryCompletionDateStruct",
        "designModule",
        "designModule.enrollmentInfo",
        "armsInterventionsModule",
        "sponsorCollaboratorsModule",
        "sponsorCollaboratorsModule.leadSponsor",
        "conditionsModule",
        "contactsLocationsModule",
    ]
    strings = [
        "identificationModule.briefTitle",
        "identificationModule.officialTitle",
        "statusModule.overallStatus",
        "statusModule.whyStopped",
        "statusModule.startDateStruct.date",
        "statusModule.completionDateStruct.date",
        "statusModule.primaryCompletionDateStruct.date",
        "designModule.studyType",
        "sponsorCollaboratorsModule.leadSponsor.name",
        "sponsorCollaboratorsModule.leadSponsor.class",
    ]
    arrays = {
        "designModule.phases": (),
        "conditionsModule.conditions": (),
        "armsInterventionsModule.interventions": ("type", "name"),
        "sponsorCollaboratorsModule.collaborators": ("name", "class"),
        "contactsLocationsModule.locations": ("facility", "city", "state", "country", "status"),
    }

    def cast(path: str) -> Column:
        value = typed
        for name in path.split("."):
            value = value[name]
        return value

    ok = typed.isNotNull() | _object_ok(_at(study, ps))
    for p in objects:
        ok = ok & (cast(p).isNotNull() | _object_ok(_at(study, f"{ps}.{p}")))
    for p in strings:
        ok = ok & (_plain(cast(p)) | _scalar_ok(_at(study, f"{ps}.{p}"), "STRING"))
    ok = ok & _whole_int(_at(study, f"{ps}.designModule.enrollmentInfo.count"))
    for p, fields in arrays.items():
        plain = F.forall(cast(p), _plain_fields(*fields) if fields else _plain)
        exact = _array_ok(_at(study, f"{ps}.{p}"), _object_with_strings(*fields) if fields else _string_or_null)
        ok = ok & (F.coalesce(plain, F.lit(False)) | exact)
    ok = ok & _scalar_ok(_at(study, "$.hasResults"), "BOOLEAN")
    return ~ok


def _longer(x: Column, limit: int) -> Column:
    return F.coalesce(F.length(x) > limit, F.lit(False))


def length_errors(ps: Column, nct_id: Column) -> Column:
    """True when a typed study holds a value longer than its column allows."""
    status = ps["statusModule"]
    design = ps["designModule"]
    sponsors = ps["sponsorCollaboratorsModule"]
    mentions = F.concat(
        F.array(sponsors["leadSponsor"]),
        F.coalesce(sponsors["collaborators"], F.array().cast("array<struct<name:string,class:string>>")),
    )

    def sponsor_too_long(m: Column) -> Column:
        # Cleaning only shortens a name, so it is left out where nothing can be too long.
        name = clean_sponsor_name(m["name"])
        return F.coalesce(
            (_longer(m["name"], LIMITS["sponsor_name"]) | _longer(m["class"], LIMITS["sponsor_class"]))
            & (F.length(name) > 0)
            & ((F.length(name) > LIMITS["sponsor_name"]) | _longer(m["class"], LIMITS["sponsor_class"])),
            F.lit(False),
        )

    def site_too_long(s: Column) -> Column:
        return (
            _longer(s["city"], LIMITS["city"])
            | _longer(s["state"], LIMITS["state"])
            | _longer(s["country"], LIMITS["country"])
            | _longer(s["status"], LIMITS["site_status"])
        )

    conditions = ps["conditionsModule"]["conditions"]
    sites = ps["contactsLocationsModule"]["locations"]
    return (
        _longer(nct_id, LIMITS["nct_id"])
        | _longer(status["overallStatus"], LIMITS["overall_status"])
        | _longer(design["studyType"], LIMITS["study_type"])
        | _longer(highest_phase(design["phases"]), LIMITS["phase"])
        | _longer(F.get(ps["armsInterventionsModule"]["interventions"], 0)["type"], LIMITS["intervention_type"])
        | F.coalesce(F.exists(mentions, sponsor_too_long), F.lit(False))
        | F.coalesce(F.exists(conditions, lambda c: _longer(c, LIMITS["condition_name"])), F.lit(False))
        | F.coalesce(F.exists(sites, site_too_long), F.lit(False))
    )


def _once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Append ``exprs`` as columns computed exactly once per row.

    The values come out of a one-row generator (``inline`` of a one-element
    array).  A filter on a generator's output cannot be pushed beneath it, so the
    optimizer never copies these large expressions into later filters and
    projections; downstream operators only reference the resulting columns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def validate_studies(studies: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason``, the typed ``protocol`` struct and ``has_results``.

    ``studies`` carries the VARIANT column ``study`` and ``nct_id`` as produced by
    the page and response sources.  ``protocol`` is only filled for valid studies.
    ``has_results`` is false when the key is absent and null when it is JSON null.
    """
    study = F.col("study")
    is_object = F.try_variant_get(study, "$", "struct<>").isNotNull()
    has_id = F.coalesce(F.length("nct_id") >= 1, F.lit(False))
    flag = _at(study, "$.hasResults")
    has_results = (
        F.when(flag.isNull(), F.lit(False))
        .when(F.is_variant_null(flag), F.lit(None).cast("boolean"))
        .otherwise(F.try_variant_get(flag, "$", "boolean"))
    )
    typed = _once(
        studies, _typed=F.try_variant_get(study, "$.protocolSection", PROTOCOL_SECTION_DDL), _has_results=has_results
    )
    checked = _once(
        typed,
        _pre=F.when(~is_object, F.lit("not_object"))
        .when(~has_id, F.lit("missing_id"))
        .when(type_errors(study, F.col("_typed")), F.lit("bad_type")),
    )
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_typed").isNull() & is_object, F.lit("bad_type")).when(
            length_errors(F.col("_typed"), F.col("nct_id")), F.lit("too_long")
        ),
    )
    decided = _once(checked, reason=reason)
    valid = F.col("reason").isNull()
    return decided.select(
        *studies.columns,
        "reason",
        valid.alias("valid"),
        F.when(valid, F.col("_typed")).alias("protocol"),
        F.when(valid, F.col("_has_results")).alias("has_results"),
    )


def valid_studies(validated: DataFrame) -> DataFrame:
    """The typed valid studies: ``page_file, study_pos, nct_id, protocol, has_results``."""
    return validated.filter("valid").select("page_file", "study_pos", "nct_id", "protocol", "has_results")


def quarantine(validated: DataFrame) -> DataFrame:
    """The rejected studies with their reason and original JSON text."""
    return validated.filter(~F.col("valid")).select("page_file", "study_pos", "nct_id", "reason", "study_json")


def require_id(studies: DataFrame) -> DataFrame:
    """Studies that are JSON objects with a string ``nctId`` of at least one character.

    No trimming: an id with a leading space is kept, an empty one is not.
    """
    study = F.col("study")
    keep = F.try_variant_get(study, "$", "struct<>").isNotNull() & F.coalesce(
        F.length("nct_id") >= 1, F.lit(False)
    )
    return studies.filter(keep)
