"""Tests for identity resolution across customer accounts. All personal data in this file is synthetic."""

from itertools import combinations
from random import Random

from tests.helpers import customer, line, make_shop, order, values
from tillmark.reports.accounts import match_identities


def _run_identity_matching(
    spark, accounts: list[tuple], repeat_purchases: dict[int, tuple]
) -> list[tuple]:
    """Run identity matching on (email, name, country) rows, assigning customer IDs from 1.

    Each customer in `repeat_purchases` gets two orders containing the listed products.
    """
    orders = [
        order(id * 10 + order_index, id, "2024-01-01")
        for id in repeat_purchases
        for order_index in (0, 1)
    ]
    order_items = [
        (row[0], product_id)
        for row in orders
        for product_id in repeat_purchases[row[1]]
    ]
    shop = make_shop(
        spark,
        shop_customers=[customer(id, *row) for id, row in enumerate(accounts, 1)],
        shop_orders=orders,
        shop_order_items=[line(id, *row) for id, row in enumerate(order_items)],
    )
    return sorted(values(match_identities(shop)))


def test_match_requires_same_email_or_name_with_secondary_signal(spark):
    cases = [
        ("ana.luvek@post.example", "Ana Luvek", "US", (1, 3, "same_email")),
        ("ANA.LUVEK@POST.EXAMPLE ", "A. L.", None, (1, 3, "same_email")),
        (
            "analuvek+sale@other.example",
            "LUVEK, Ana",
            "us ",
            (1, 3, "same_name_and_mailbox"),
        ),
        (
            "oskar.brelmark@post.example",
            "Oskar Brelmark",
            None,
            (4, 2, "same_name_similar_mailbox"),
        ),
        (
            "oskar.berlmark@post.example",
            "Oskar Brelmark",
            None,
            (4, 2, "same_name_similar_mailbox"),
        ),
        ("oskar.brelmark@other.example", "Someone Else", None, (6, 1, None)),
        (
            "kim.dorvell1@post.example",
            "Kim Dorvell",
            None,
            (7, 2, "same_name_and_habits"),
        ),
        ("kim.dorvell2@post.example", "Kim Dorvell", None, (8, 1, None)),
        ("work@firm.example", "Kim Dorvell", None, (7, 2, "same_name_and_habits")),
        # Same-name accounts must not match on best-sellers alone, or on an email local part that only repeats the name.
        ("first@post.example", "Lee Marrow", None, (10, 1, None)),
        ("second@other.example", "Lee Marrow", None, (11, 1, None)),
        ("john.smith@a.example", "John Smith", "US", (12, 1, None)),
        ("johnsmith@b.example", "John Smith", "NZ", (13, 1, None)),
        ("john_smith@c.example", "John Smith", "US", (14, 1, None)),
        ("john.a.smith@a.example", "John Smith", "US", (15, 1, None)),
        (
            "k.vandermolen@post.example",
            "Katherine Vandermolen",
            "NL",
            (16, 2, "similar_name_same_mailbox"),
        ),
        (
            "kvandermolen@post.example",
            "Katharine Vandermolen",
            None,
            (16, 2, "similar_name_same_mailbox"),
        ),
    ]
    repeat_purchases = {
        7: (1, 2, 8),
        9: (1, 2, 9),
        8: (1, 3),
        6: (1, 2),
    } | dict.fromkeys(range(10, 210), (8, 9))
    identities = _run_identity_matching(
        spark, [case[:3] for case in cases], repeat_purchases
    )
    assert [row[1:] for row in identities] == [case[3] for case in cases]


def test_matching_meets_precision_and_recall_thresholds_on_synthetic_data(spark):
    rng = Random(1)

    def generate_word() -> str:
        return "".join(rng.choice("bdklmnrstv") + rng.choice("aeiou") for _ in range(3))

    def add_typo(text: str) -> str:
        return f"{text[:3]}x{text[4:]}"

    names = [f"{generate_word()} {generate_word()}" for _ in range(500)]
    accounts = []
    true_person_ids = []
    repeat_purchases = {}
    used_emails = set()
    for person_id in range(2_000):
        name = rng.choice(names)
        country = rng.choice(["US", "NZ", "NL"])
        domain = f"host{rng.randrange(50)}.example"
        local_part = name.replace(" ", ".") + rng.choice(
            ["", str(rng.randrange(1_000, 10_000))]
        )
        if (local_part, domain) in used_emails:
            continue
        used_emails.add((local_part, domain))
        duplicate_variants = [
            (f"{local_part.upper()}@{domain}", name),
            (f"{local_part.replace('.', '')}+shop@{domain}", add_typo(name)),
            (f"{generate_word()}{generate_word()}@work.example", name.upper()),
        ]
        if local_part[-1].isdigit():
            duplicate_variants += [
                (f"{local_part}@work.example", name),
                (f"{add_typo(local_part)}@{domain}", name),
            ]
        product_ids = (0, 1, *rng.sample(range(2, 3_000), 2))
        for email, display_name in [
            (f"{local_part}@{domain}", name),
            *rng.sample(duplicate_variants, rng.random() < 0.2),
        ]:
            accounts.append((email, display_name, country))
            true_person_ids.append(person_id)
            repeat_purchases[len(accounts)] = (
                product_ids if rng.random() < 0.9 else product_ids[:2]
            )

    def get_matching_pairs(person_ids: list[int]) -> set[tuple[int, int]]:
        return {
            (a, b)
            for a, b in combinations(range(len(person_ids)), 2)
            if person_ids[a] == person_ids[b]
        }

    true_pairs = get_matching_pairs(true_person_ids)
    predicted_pairs = get_matching_pairs(
        [row[1] for row in _run_identity_matching(spark, accounts, repeat_purchases)]
    )
    assert len(true_pairs & predicted_pairs) >= 0.9 * len(true_pairs), "recall"
    assert len(true_pairs & predicted_pairs) >= 0.93 * len(predicted_pairs), "precision"
