"""Identity resolution tests. All people, addresses and phone numbers are synthetic test data."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

from stampbook.identity.clusters import cluster_consumers
from stampbook.identity.households import find_household_pairs, similar_addresses
from stampbook.identity.linkage import (
    count_agreeing_pairs,
    consumer_record_linkage,
    link_records,
)
from stampbook.identity.match_model import COMPARISON_FIELDS, count_exact_patterns
from tests import brute_force
from tests.support import (
    addresses,
    collect_multiset,
    november_date,
    create_df,
    collect_rows,
    make_registration_row,
    registrations,
    fetch_sql_rows,
)


def test_shared_cards_and_historical_phones_cluster_consumers_transitively():
    cards = [("C3", "L1"), ("C2", "L1"), ("C4", ""), ("C5", ""), ("C6", "1234567")]
    phones = [
        ("C2", "123-4567"),
        ("C2", "7654321"),
        ("C1", "(1) 234567"),
        ("C4", "0"),
        ("C5", "0"),
    ]
    clusters_df = cluster_consumers(
        registrations(
            *[make_registration_row(*consumer_card) for consumer_card in cards]
        ),
        addresses(
            *[(consumer_id, None, None, None, phone) for consumer_id, phone in phones]
        ),
    )
    expected_cluster = [(consumer_id, "C1", 3) for consumer_id in ("C1", "C2", "C3")]
    assert sorted(collect_rows(clusters_df)) == expected_cluster + [
        (c, c, 1) for c in ("C4", "C5", "C6")
    ]


def test_household_pairs_match_brute_force(spark, snapshot):
    expected = brute_force.housemates(
        fetch_sql_rows(snapshot, "FROM address_documents")
    )
    assert collect_multiset(similar_addresses(spark, snapshot)) == collect_multiset(
        expected
    )


def test_matches_street_typo_in_city_without_house_numbers():
    rng = Random(0)
    streets = [
        "".join(rng.choices(ascii_lowercase, k=14)) + " road" for _ in range(20_000)
    ]
    streets.append(streets[0][:3] + streets[0][4:10] + "ø" + streets[0][10:])
    address_rows = [
        (f"C{n}", "North", "Ash", street, None) for n, street in enumerate(streets)
    ]
    assert collect_rows(find_household_pairs(addresses(*address_rows))) == [
        ("C0", "C20000", 2)
    ]


def test_agreement_pattern_counts_match_pairwise_comparison():
    rng = Random(0)
    records = [
        [rng.choice(["a", "a", "b", None]) for _ in COMPARISON_FIELDS]
        for _ in range(60)
    ]
    expected = [0] * 2 ** len(COMPARISON_FIELDS)
    for left, right in combinations(records, 2):
        expected[
            sum(1 << n for n, (a, b) in enumerate(zip(left, right)) if a and a == b)
        ] += 1
    schema = ", ".join(f"{name} string" for name in ("cnsm_id", *COMPARISON_FIELDS))
    df = create_df(schema, [(str(n), *record) for n, record in enumerate(records)])
    assert count_exact_patterns(count_agreeing_pairs(df)) == expected


def test_merges_injected_duplicates_but_not_household_members():
    rng = Random(0)
    registration_rows = []
    address_rows = []

    def add_consumer(
        consumer_id, street, phone, gender, child_genders, on=november_date(12)
    ):
        row = make_registration_row(
            consumer_id, card=f"card {consumer_id}", gender=gender, on=on
        )
        children = [
            (f"{consumer_id}/{n}", str(n), child_gender)
            for n, child_gender in enumerate(child_genders)
        ]
        registration_rows.extend(
            (*row[:8], *child, on) for child in children or [row[8:11]]
        )
        address_rows.append((consumer_id, "North", "Ash", street, phone))

    def random_person():
        phone = str(rng.randrange(10**8, 10**9))
        return phone, rng.choice("FM"), rng.choices("FM", k=rng.randrange(4))

    for n in range(1200):
        street, (phone, *attributes) = f"{n} Orchard Lane", random_person()
        add_consumer(f"P{n}", street, phone, *attributes)
        if n < 200:
            street_variant = rng.choice(
                [street, street.upper(), f"{n} Orchad Lane", f"{n} Elsewhere"]
            )
            add_consumer(
                f"P{n} again",
                street_variant,
                f"+{phone[:3]} {phone[3:]}",
                *attributes,
                on=november_date(13),
            )
        elif n < 600:
            add_consumer(f"H{n}", street, *random_person())
        elif n < 612:
            add_consumer(f"S{n}", "1 Shop Counter", "5550000", *random_person()[1:])

    linked_df = link_records(
        registrations(*registration_rows), addresses(*address_rows)
    )
    merged = dict(
        collect_rows(linked_df.where("cnsm_id <> person_id"), "cnsm_id", "person_id")
    )
    true_positives = [
        consumer_id
        for consumer_id, person_id in merged.items()
        if consumer_id == f"{person_id} again"
    ]
    assert len(true_positives) >= 0.95 * 200 and len(true_positives) >= 0.97 * len(
        merged
    )
    golden_records = collect_rows(
        linked_df.where("person_id = 'P0'"), "person_ids", "lty_id"
    )
    assert golden_records == [(2, "card P0 again")] * 2


def test_every_consumer_belongs_to_exactly_one_person(spark, snapshot):
    consumers_sql = (
        "SELECT DISTINCT regis_cnsm_id FROM staged_registrations EXCEPT SELECT NULL"
    )
    linked_pdf = consumer_record_linkage(spark, snapshot).toArrow().to_pandas()
    assert collect_multiset(zip(linked_pdf.cnsm_id)) == collect_multiset(
        fetch_sql_rows(snapshot, consumers_sql)
    )
    consumers_by_person = linked_pdf.groupby("person_id").cnsm_id
    assert (consumers_by_person.transform("min") == linked_pdf.person_id).all()
    assert (consumers_by_person.transform("size") == linked_pdf.person_ids).all()
    assert linked_pdf.match_probability.between(0, 1).all()


def test_merges_duplicate_groups_of_any_size_but_not_consumers_sharing_shop_contact_details():
    rng = Random(0)
    registration_rows = []
    address_rows = []

    def add_consumer(consumer_id, street, phone, card, gender, child=None):
        registration_rows.append(
            make_registration_row(consumer_id, card=card, gender=gender, child=child)
        )
        address_rows.append((consumer_id, "North", "Ash", street, phone))

    for n in range(600):
        attributes = (f"card {n}", rng.choice("FM"), rng.choice([None, "K"]))
        add_consumer(f"P{n}", f"{n} Orchard Lane", str(10**8 + n), *attributes)
    for n in range(30):
        add_consumer(
            f"shop {n}", "1 Shop Counter", "5550000", f"shop card {n}", "FM"[n % 2]
        )
    for size in (5, 10, 100):
        for n in range(size):
            add_consumer(
                f"{size}/{n}",
                f"{size} Mill Row",
                f"7770000{size}",
                f"same {size}",
                "F",
                "K",
            )

    linked_df = link_records(
        registrations(*registration_rows), addresses(*address_rows)
    )
    cluster_sizes = collect_multiset(linked_df.where("person_ids > 1"), "person_id")
    assert cluster_sizes == {("5/0",): 5, ("10/0",): 10, ("100/0",): 100}
