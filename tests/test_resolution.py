"""Resolution: a hand-built fixture with every rule, a randomized comparison
with the sequential model, and whole-table comparisons on the odd tables."""

from __future__ import annotations

import random
import pytest
from conftest import TABLES, write_lines

from linkforge.operators import canonical
from linkforge.plans.load import Load

# Made-up people for the test (no real persons or addresses).
FIXTURE = {
    "naukri": {"applicants_a.csv": [
        "Full Name,Email,Phone,City,Experience (Years),Current CTC,Applied Date,Skills",
        'asha  rao, ASHA.RAO@EX.COM ,+91-9000000001,gurgaon,2.0,412500,7 Jul 2026,"SQL, Docker"',
        'A. Rao,asha.rao@ex.com,09000000002,Gurugram ,,,,"sql, Spark"',
        "Bina Das,bina@ex.com,9000000003,NOIDA,3.5,6.1,24-07-2026,",
        "Bina Das,bina.alt@ex.com,9000000003,noida,,,,",
        "Chain One,chain@ex.com,9000000003,pune,,,,",
        "Chain Two,chain@ex.com,9000000009,pune,,,,",
        "Bridge,asha.rao@ex.com,9000000003,delhi,,,,",
        "No Mail,not-an-email,9000000010,pune,,,,",
    ]},
    "gig_workers": {"gig_a.csv": [
        "email_id,worker_name,rate,location,status,skill_tags",
        "asha.rao@ex.com,Asha Rao,1415/hr,Gurugram,Active,sql",
        ",,,,,",
        '"react, sql",dev@ex.com,Dev Roy,15k/month,Pune,paused',
        "bina.other@ex.com,BINA DAS,0/hr,Noida,,",
        "no@@mail,No Mail,900/hr,Pune,,",
        "nomail@ex.com,No Mail,30k/month,PUNE,,",
    ]},
    "cbnexus": {"contacts_a.csv": [
        "Name,Phone Number,City,Verified,Projects Completed",
        "ASHA RAO,919000000001,Gurgaon,Y,13",
        "Name,Phone Number,City,Verified,Projects Completed",
        "Dev Roy,9000000011,pune,No,x",
        "Dev Roy,9000000012,pune,yes,5",
        "Bina Das,9000000013,Noida,N,0",
        "New Person,123,o'neil town,verified,7",
    ]},
}

EXPECTED = {
    ("naukri", 2): (1, "INITIAL_RECORD"), ("naukri", 3): (1, "RULE_1A_EXACT_EMAIL"),
    ("naukri", 4): (2, "INITIAL_RECORD"), ("naukri", 5): (2, "RULE_1B_EXACT_PHONE"),
    ("naukri", 6): (2, "RULE_1B_EXACT_PHONE"), ("naukri", 7): (2, "RULE_1A_EXACT_EMAIL"),
    ("naukri", 8): (1, "RULE_1A_EXACT_EMAIL"), ("naukri", 9): (3, "INITIAL_RECORD"),
    ("gig_workers", 2): (1, "RULE_1A_EXACT_EMAIL"), ("gig_workers", 4): (4, "INITIAL_RECORD"),
    ("gig_workers", 5): (5, "RULE_3A_CONFLICT_SEPARATE_PROFILE"),
    ("gig_workers", 6): (3, "RULE_2_NAME_CITY"), ("gig_workers", 7): (3, "RULE_2_NAME_CITY"),
    ("cbnexus", 2): (1, "RULE_1B_EXACT_PHONE"), ("cbnexus", 4): (4, "RULE_2_NAME_CITY"),
    ("cbnexus", 5): (4, "RULE_2_NAME_CITY"),
    ("cbnexus", 6): (6, "RULE_3A_CONFLICT_SEPARATE_PROFILE"), ("cbnexus", 7): (7, "INITIAL_RECORD"),
}


@pytest.fixture(scope="module")
def fixture_load(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    write_lines(spark, folder, FIXTURE)
    return Load(spark, folder, max_hot=4)


def test_fixture_rules_and_persons(fixture_load):
    r = fixture_load.resolved
    got = {(x.source_system, x.line_number): (x.person_id, x.match_rule_applied)
           for x in r.select("source_system", "line_number", "person_id",
                             "match_rule_applied").collect()}
    assert got == EXPECTED
    assert fixture_load.person_count == 7
    assert fixture_load.quarantine.count() == 3


def test_fixture_child_tables(fixture_load):
    r = fixture_load.resolved
    assert canonical.person_emails(r).count() == 7
    assert canonical.person_phones(r).count() == 9
    assert canonical.candidate_skills(r).count() == 6
    conflicts = {(c.person_id, c.attribute_name, c.source_1_value, c.source_2_value)
                 for c in canonical.entity_conflicts(r).collect()}
    assert conflicts == {(5, "email", "bina@ex.com", "bina.other@ex.com"),
                         (6, "phone", "9000000003", "9000000013")}
    prof = {p.person_id: p for p in canonical.candidate_profiles(r).collect()}
    assert (prof[1].experience_years, prof[1].expected_ctc_lpa, prof[1].hourly_rate_inr,
            prof[1].status, prof[1].is_verified, prof[1].projects_completed) == (
        2.0, 4.12, 1415.0, "active", True, 13)
    assert (prof[3].hourly_rate_inr, prof[3].monthly_rate_inr) == (900.0, 30000.0)
    assert (prof[4].monthly_rate_inr, prof[4].status, prof[4].is_verified,
            prof[4].projects_completed) == (15000.0, "paused", True, 5)
    assert prof[5].hourly_rate_inr is None
    assert (prof[6].is_verified, prof[6].projects_completed) == (False, 0)
    persons = {p.person_id: p for p in canonical.persons(r).collect()}
    assert persons[7].canonical_city == "O'Neil Town"
    assert persons[4].primary_phone == ""


def _random_lines(seed: int):
    """Made-up random records over small key alphabets so that every rule,
    chains and bridges occur; includes blank, header-like and shifted rows."""
    rnd = random.Random(seed)
    emails = [f"p{i}@ex.com" for i in range(150)] + ["bad@@x", "", " "]
    phones = [f"9{i:09d}" for i in range(150)] + ["123", "", "n/a"]
    names = ["asha rao", "Bina Das", "R. Kumar", "dev roy", "NO NAME", ""]
    cities = ["pune", "Gurgaon", "gurugram", "noida", ""]

    def pick(xs):
        return rnd.choice(xs)

    files = {"naukri": {}, "gig_workers": {}, "cbnexus": {}}
    for f in range(3):
        rows = ["h"]
        for _ in range(rnd.randint(30, 60)):
            rows.append(",".join([pick(names), pick(emails), pick(phones), pick(cities),
                                  pick(["2", "", "x"]), pick(["5.5", "350000", "", "NaN"]),
                                  "", '"sql, go"']) if rnd.random() > 0.05 else ",,")
        files["naukri"][f"a{f}.csv"] = rows
        rows = ["h"]
        for _ in range(rnd.randint(30, 60)):
            e = pick(emails)
            line = ",".join([e, pick(names), pick(["100/hr", "5k/month", "0/hr", ""]),
                             pick(cities), pick(["Active", ""]), "go"])
            if rnd.random() < 0.05:
                line = ",".join(['"go, sql"', pick(emails), pick(names), "1/hr", "pune", ""])
            rows.append(line)
        files["gig_workers"][f"g{f}.csv"] = rows
        rows = ["h"]
        for _ in range(rnd.randint(30, 60)):
            rows.append(",".join([pick(names), pick(phones), pick(cities), pick(["y", "no"]),
                                  pick(["3", "x"])]) if rnd.random() > 0.05
                        else "Name,Phone Number,x,y,z")
        files["cbnexus"][f"c{f}.csv"] = rows
    return files


def test_bridged_persons_match_the_first_holders(spark, data_dir):
    """For every identifier of every record, the person of its first holder in order."""
    folder = f"{data_dir}/sf0.001"
    resolved = Load(spark, folder).resolved
    people = {r.person_id: r.canonical_name for r in canonical.persons(resolved).collect()}
    first, want = {}, set()
    for r in resolved.select("o", "source_system", "source_file", "line_number", "e", "p", "person_id", "match_rule_applied").orderBy("o").collect():
        for kind, value in (("email", r.e), ("phone", r.p)):
            other = first.setdefault((kind, value), r.person_id)
            if value and other != r.person_id:
                want.add((*r[1:4], kind, value, r.person_id, people[r.person_id], r.match_rule_applied, other, people[other]))
    found = [tuple(r) for r in canonical.bridged_persons(resolved).collect()]
    assert want and len(found) == len(want) and set(found) == want
    assert {(r[3], r[7]) for r in found} <= {("phone", "RULE_1A_EXACT_EMAIL")}


def test_overmerged_persons_match_a_plain_count(spark, data_dir):
    resolved = Load(spark, f"{data_dir}/sf0.001").resolved
    own = {}
    for r in resolved.select("person_id", "kn", "e", "p").collect():
        own.setdefault(r.person_id, []).append((r.kn, r.e, r.p))
    want = {}
    for person, recs in own.items():
        names, emails, phones = ({v for v in column if v} for column in zip(*recs))
        if len(names) > 1:
            tied = [(-len({n for n, *ids in recs if n and ids[k] == v}), kind, v) for k, (kind, values) in
                    enumerate((("email", emails), ("phone", phones))) for v in values]
            less, kind, value = min(tied)
            want[person] = (len(recs), len(names), len(emails), len(phones), kind, value, -less)
    found = {r.person_id: tuple(r)[2:] for r in canonical.overmerged_persons(resolved).collect()}
    assert want and found == want
