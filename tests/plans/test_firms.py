import random
from itertools import combinations

from pyspark.sql import functions as F

from tallyhouse.plans.sales.firms import match_company_names
from tallyhouse.sources.tables import read_table
from tests.support import collect_rows

# Synthetic accounts: (customer_id, company_name, expected firm_id, expected relation).
ACCOUNTS = [
    ("A1", "Brombeer Peña Provisions", "A1", "same_name"),
    ("A2", "Brombeer Peña Provisions", "A1", "same_name"),
    ("A3", " PROVISIONS, BROMBEER PENA Ltd.", "A1", "reworded"),
    ("A4", "BrombeerPeña Provisions\nc/o Somebody Else", "A1", "reworded"),
    ("A5", "Brombeer Peña Provisons", "A1", "misspelt"),
    ("A6", "Bormbeer Peña Provisons", "A1", "misspelt"),
    ("B1", "Brombeer Quitte Provisions", "B1", "only_account"),
    ("C1", "Harbour Store 1021", "C1", "only_account"),
    ("C2", "Harbour Store 1022", "C2", "only_account"),
    ("D1", "Bora", "D1", "only_account"),
    ("D2", "Dora", "D2", "only_account"),
    ("E1", None, "E1", "only_account"),
    ("E2", None, "E2", "only_account"),
    ("F1", " Ltd. ", "F1", "only_account"),
    ("F2", "", "F2", "only_account"),
    ("G1", "x" * 200_000, "G1", "same_name"),
    ("G2", "X" * 200_000, "G1", "reworded"),
    ("H1", "Tiemens AG", "H1", "same_name"),
    ("H2", "Tiemns AG", "H1", "misspelt"),
    ("I1", "Zorbex Tea Traders", "I1", "same_name"),
    ("I2", "Zorbex Tea Traders", "I1", "same_name"),
    ("I3", "Zorbex Tae Traders", "I1", "misspelt"),
    ("J1", "abcde" * 15, "J1", "same_name"),
    ("J2", "abcde" * 7 + "abde" + "abcde" * 7, "J1", "misspelt"),
    ("K1", "Wexbrige Imprts", "K2", "misspelt"),
    ("K2", "Wexbridge Imports", "K2", "same_name"),
]


def test_name_variants_match_and_distinct_names_do_not(table):
    customers = table(
        "customers", "customer_id company_name", [row[:2] for row in ACCOUNTS]
    )
    matched = collect_rows(
        match_company_names(customers),
        "customer_id",
        "company_name",
        "firm_id",
        "relation",
    )
    assert sorted(matched) == ACCOUNTS


def test_fuzzy_matching_is_not_transitive_and_shared_phone_relaxes_threshold(table):
    chain = [
        "Miller Foods",
        "Filler Foods",
        "Fuller Foods",
        "Fuller Goods",
        "Fuller Woods",
    ]
    accounts = [
        (f"Q{n}", f"Quillon {name}", None, "GB") for n, name in enumerate(chain)
    ]
    accounts += [
        ("B", "Bora", "555-0101-22", "DE"),
        ("D", "Dora", "(555) 010122", "FR"),
    ]
    accounts += [("L", "Lino", "000000000", "DE"), ("M", "Mino", "000000000", "DE")]
    matched = match_company_names(
        table("customers", "customer_id company_name phone country", accounts)
    )
    firm_ids = dict(collect_rows(matched, "customer_id", "firm_id"))
    assert firm_ids["Q0"] not in (firm_ids["Q3"], firm_ids["Q4"])
    assert firm_ids["B"] == firm_ids["D"] and firm_ids["L"] != firm_ids["M"]


def test_shared_phone_or_country_on_any_account_relaxes_name_threshold(table):
    # Synthetic accounts: (customer_id, company_name, phone, country, expected firm_id).
    accounts = [
        ("A1", "Bora", "555010122", "DE", "A1"),
        ("A2", "Bora", "111222333", "DE", "A1"),
        ("A3", "Bora", None, None, "A1"),
        ("A4", "Dora", "555010122", "FR", "A1"),
        ("A5", "Dora", "222333444", "FR", "A1"),
        # A more frequent name one edit from both, with no phone or country in common.
        *((f"B{n}", "Cora", f"77701012{n}", "IT", "B1") for n in range(1, 5)),
        ("C1", "Quillonex", None, "AT", "C1"),
        ("C2", "Quillonex", None, "GB", "C1"),
        ("C3", "Quillomex", None, "GB", "C1"),
        # Sharing several countries relaxes the threshold no more than sharing one.
        *(
            (f"D{country}", "Lino", None, country, "DAT")
            for country in ("AT", "BE", "CH", "DK")
        ),
        *(
            (f"E{country}", "Mino", None, country, "EAT")
            for country in ("AT", "BE", "CH", "DK")
        ),
    ]
    columns = "customer_id company_name phone country"
    matched = match_company_names(
        table("customers", columns, [row[:4] for row in accounts])
    )
    assert dict(collect_rows(matched, "customer_id", "firm_id")) == {
        row[0]: row[4] for row in accounts
    }


def test_precision_and_recall_with_synthetic_near_misses(table):
    rng = random.Random(2)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    def inject_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        return (
            text[:pos]
            + rng.choice([text[pos + 1], text[pos + 1] + text[pos]])
            + text[pos + 2 :]
        )

    accounts = []
    for firm in range(300):
        first = generate_word()
        second = generate_word()
        trade = rng.choice(["imports", "trading", "stores"])
        accounts += [
            (f"{firm}/0", f"{first} {second} {trade}"),
            (f"{firm}/1", f"{first} {second} {trade} Ltd"),
            (f"{firm}/2", f"{first} {second[:3]}y{second[4:]} {trade}"),
            (f"{firm}/3", f"{inject_typo(first)} {second} {inject_typo(trade)}"),
            (f"{firm} two letters off/0", f"wy{first[2:]} {second} {trade}"),
            (f"{firm} beside a typo/0", f"{first} {second[:3]}yx{second[5:]} {trade}"),
            (f"{firm} other trade/0", f"{first} {second} catering"),
        ]
    matched = collect_rows(
        match_company_names(table("customers", "customer_id company_name", accounts))
    )
    firms = [
        (customer_id.split("/")[0], firm_id) for customer_id, _, firm_id, *_ in matched
    ]
    pairs = [(a[0] == b[0], a[1] == b[1]) for a, b in combinations(firms, 2)]
    true_positives = pairs.count((True, True))
    assert true_positives / (true_positives + pairs.count((False, True))) >= 0.99
    assert true_positives / (true_positives + pairs.count((True, False))) >= 0.99


def test_injected_typos_match_without_merging_distinct_firms(spark, table, medium_dir):
    customers = read_table(spark, medium_dir, "customers")
    rng = random.Random(1)
    # Skip misspelt names: a second typo would need a transitive match, which is not allowed.
    clean_df = match_company_names(customers).filter("relation != 'misspelt'")
    has_simple_name = F.col("company_name").rlike("^[A-Za-z]{6,} [A-Za-z]{4}")
    originals = sorted(clean_df.filter(has_simple_name).collect())
    copies = []
    for customer in originals:
        name = customer.company_name
        pos = rng.randrange(5)
        replacement = rng.choice(["", "w", name[pos] * 2])
        copies.append(
            (f"{customer.customer_id}~", name[:pos] + replacement + name[pos + 1 :])
        )

    matched = match_company_names(
        customers.union(table("customers", "customer_id company_name", copies))
    )

    firm_ids = dict(collect_rows(matched, "customer_id", "firm_id"))
    assert len(copies) > 100
    assert all(firm_ids[copy_id] == firm_ids[copy_id[:-1]] for copy_id, _ in copies)
    n_names = customers.select(F.lower(F.trim("company_name"))).distinct().count()
    assert len(set(firm_ids.values())) > 0.98 * n_names
