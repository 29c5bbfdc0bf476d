"""Section splitting, integrity counts and rename links against brute force over parsed JSON."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from ladderlake import schemas as S
from ladderlake.plans import landing, marts
from ladderlake.plans.staging import documents, roster_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, tables):
    return f"{tables}/{request.param}"


@pytest.fixture(scope="module")
def parsed(spark, root):
    return {(r.league, r.date): json.loads(r.body) for r in documents(spark, root).collect()}


def test_sections_round_trip(spark, root, parsed):
    got = defaultdict(dict)
    for r in landing.split_ladder_sections(spark, root).collect():
        got[(r.league, r.date)][r.section] = json.loads(r.json)
    assert got.keys() == parsed.keys()
    for key, doc in parsed.items():
        sections = got[key]
        assert len(sections) == 13
        assert sections[S.ROSTER_SECTION] == {k: doc[k] for k in S.ROSTER_KEYS}
        for k in S.SECTION_KEYS:
            assert sections[k.lower()] == doc[k]


def _decoded(gaps):
    total, out = 0, []
    for g in gaps:
        total += g or 0
        out.append(total)
    return out


def test_integrity_counts(spark, root, parsed):
    use_dictionary = {"uniqueItemUse": "uniqueItems", "activeSkillUse": "activeSkills", "allSkillUse": "allSkills",
                      "keystoneUse": "keystones", "masteryUse": "masteries"}
    expected = {}
    for key, doc in parsed.items():
        n = len(doc["names"] or [])
        siblings = [doc[k] for k in S.ROSTER_KEYS[1:]]
        codes = (doc["classes"] or [])[:n]
        classes = doc["classNames"]
        bad = sum(1 for c in codes if c is not None and (classes is None or c < 0 or c >= len(classes)))
        orphan = outside = 0
        for use, dictionary in use_dictionary.items():
            size = len(doc[dictionary]) if doc[dictionary] is not None else None
            for member, gaps in (doc[use] or {}).items():
                try:
                    k = int(member)
                except ValueError:
                    continue
                positions = _decoded(gaps or [])
                if size is None or k < 0 or k >= size:
                    orphan += len(positions)
                outside += sum(1 for p in positions if p >= n)
        for skill in doc["skillDetails"] or []:
            for member in (skill.get("dps") or {}):
                if member.lstrip("-").isdigit() and int(member) >= n:
                    outside += 1
        expected[key] = (n, sum(1 for a in siblings if a is not None and len(a) < n),
                         sum(1 for a in siblings if a is not None and len(a) > n),
                         sum(1 for a in siblings if a is None), bad, orphan, outside)
    got = {(r.league, r.date): (r.roster_size, r.short_arrays, r.long_arrays, r.null_arrays, r.bad_class_codes,
                                r.orphan_uses, r.outside_roster)
           for r in marts.document_integrity_report(spark, root).collect()}
    assert got == expected


def test_rename_links(spark, root):
    rows = roster_rows(documents(spark, root)).where("account_name is not null").collect()
    present = defaultdict(dict)
    for r in rows:
        present[(r.league, r.date)][r.character_id] = (r.character_name, r.account_name)
    expected = set()
    by_league = defaultdict(list)
    for league, date in present:
        by_league[league].append(date)
    all_days = {(r.league, r.date) for r in documents(spark, root).select("league", "date").collect()}
    for league in by_league:
        days = sorted(d for lg, d in all_days if lg == league)
        for prev, day in zip(days, days[1:]):
            before, after = present.get((league, prev), {}), present.get((league, day), {})
            gone, new = defaultdict(list), defaultdict(list)
            for cid, (name, acct) in before.items():
                if cid not in after:
                    gone[acct].append((name, cid))
            for cid, (name, acct) in after.items():
                if cid not in before:
                    new[acct].append((name, cid))
            for acct in gone.keys() & new.keys():
                for (_, old_id), (_, new_id) in zip(sorted(gone[acct]), sorted(new[acct])):
                    expected.add((league, day, acct, old_id, new_id))
    got = {(r.league, r.date, r.account_name, r.old_character_id, r.new_character_id)
           for r in marts.character_renames(spark, root).collect()}
    assert got == expected


def test_text_after_a_document_makes_it_invalid(spark):
    from pyspark.sql import functions as F

    from ladderlake.sources.landed import with_reason

    bodies = ['{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}']  # made up for the test
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("date", F.current_date())
    assert [r["reason"].partition(":")[0] for r in with_reason(rows).collect()] == ["bad_json", "bad_json", "missing_key"]
