"""Made-up sentences from which the personal-data trees learn.

Each list pairs wordings with ways to write a number or an address; ``{}`` is its
place. Every third wording is held back from training, so that thresholds are set
on sentences of other wording. All names, numbers and addresses are invented.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

PHONE_WORDINGS = (
    "Call me on {}.", "my phone is {}", "tel. {}", "Fax: {}", "mobile {}", "You can call the office: {} before noon",
    "Telefon {}", "Tél. {}", "teléfono: {}", "For bookings ring {} or ask at the desk", "Dial {} and wait", "my cell: {}",
    "text {} for details", "WhatsApp {}", "please phone {} today", "Ruf mich an: {}", "You may reach me at {}", "my number is {}",
)
NEUTRAL_WORDINGS = (
    "Ann Lee, {}", "ask for Tom ({})", "{} after six", "Questions? {}", "Front desk {}, open all day", "Her new one is {} now",
    "{}", "The plumber left {} on a note", "Try {} if nobody answers",
)
CARD_WORDINGS = (
    "paid by card {}", "Visa {}", "credit card number {}", "charge it to my mastercard {} please", "Karte {}", "carte {}",
    "tarjeta {}", "the debit card {} was lost", "cc {}",
)
MAIL_WORDINGS = (
    "Write to {}", "e-mail: {}", "contact {} for help", "reach me: {}", "Email me at {} please", "send it to {}.",
    "{} is my address", "Questions go to {}, not to me", "mail {} and wait",
)
YEAR_WORDINGS = (
    "Call for papers {}", "the {} season", "between {} and now", "He taught there ({})", "mobile sales {}", "Report {}: summary",
    "from {} they lived abroad", "the war of {}", "phone prices, {}", "text of {}", "{}", "Members {}",
)
DATE_WORDINGS = (
    "call {} or later", "on {}", "updated {}", "since {} we wait", "Date: {}", "the call of {} was long", "ring on {} at noon",
    "born {}", "{}", "am {} in Bonn", "phone bill {}", "seen {} again",
)
CODE_WORDINGS = (
    "order no. {}", "invoice {}", "Serial {}", "ref {}", "item {} is sold out", "ISBN {}", "ticket {} was closed", "part {}",
    "tracking {} says so", "account {}", "case {} went to court", "Bestellung {}", "patent {}", "id {}", "code {} fails",
)
COUNT_WORDINGS = (
    "they sold {} copies", "{} people live there", "it cost {} dollars", "about {} users call each day", "was {} rows long",
    "and then {} items", "the phone sold {} units", "worth {} euros", "ran {} times",
)
TABLE_WORDINGS = (
    "the {}", "values {}", "a table with {}", "and {}", "scores: {}", "position {}", "of {} in all", "call counts {}", "it was {}",
)
PLACE_WORDINGS = (
    "We met {}", "look {}", "stay {}", "he sat {}", "write {}", "call {}", "They will be {}", "I was {}", "meet {}",
)

Made = tuple[str, str | None]


def _makers(rng: random.Random, luhn: Callable[[str], bool]) -> list[tuple[tuple[str, ...], str | None, Callable[[], str]]]:
    """Wordings, the kind of personal data or None, and how to write one."""

    def n(size: int) -> str:
        return "".join(str(rng.randrange(10)) for _ in range(size))

    def block(size: int) -> str:
        return str(rng.randrange(2, 10)) + n(size - 1)

    def phone() -> str:
        form = rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "1-{}-{}-{}"))
        return form.format(block(3), block(3), n(4))

    def local_phone() -> str:
        area = "0" + str(rng.randrange(1, 10)) + n(rng.randrange(3))
        if rng.random() < 0.3:
            return area[:2] + "".join(f" {n(2)}" for _ in range(4))
        return area + rng.choice((" ", "/", "-", "", " / ")) + block(rng.randrange(6, 9))

    def card_digits() -> str:
        start = rng.choice("345") + n(14)
        return next(start + str(d) for d in range(10) if luhn(start + str(d)))

    def in_fours(digits: str) -> str:
        return rng.choice((".", "/", " - ", " ")).join(digits[i : i + 4] for i in range(0, 16, 4))

    def no_card() -> str:
        digits = n(16)
        return in_fours(digits if not luhn(digits) else digits[:-1] + str((int(digits[-1]) + 1) % 10))

    def mail() -> str:
        at, dot = rng.choice(((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "."), (" (at) ", "."), (" at ", " dot ")))
        name = rng.choice(("ann.lee", "j_smith", "info", "team7", "maria", "k.o-brien", "sales", "otto99"))
        return name + at + rng.choice(("mail", "example", "post-box", "uni-bonn", "acme")) + dot + rng.choice(("com", "org", "de", "net", "fr"))

    def year() -> str:
        return str(rng.randrange(1750, 2040))

    def date() -> str:
        y, m, d = year(), f"{rng.randrange(1, 13):02}", f"{rng.randrange(1, 29):02}"
        return rng.choice((f"{y}-{m}-{d}", f"{d}.{m}.{y}", f"{m}/{d}/{y}", f"{d}/{m}/{y}", f"{y}/{m}/{d}", f"{y}-{m}-{d} {rng.randrange(10, 24)}", f"{y}{m}{d}"))

    def code() -> str:
        parts = rng.choice(((3, 3, 4), (3, 7), (2, 5, 3), (4, 4), (10,), (8,), (3, 1, 4, 5), (5, 5), (6, 4), (12,)))
        return rng.choice("-- ./").join(n(size) for size in parts)

    def table() -> str:
        return rng.choice((" ", " ", " - ", ". ")).join(n(rng.randrange(2, 6)) for _ in range(rng.randrange(2, 9)))

    def place() -> str:
        end = rng.choice((" dot matrix", " dot com", " dot and", ".Then", ".So", ".It"))
        return rng.choice(("there", "us", "them", "me", "again")) + " at " + rng.choice(("noon", "the", "home", "work", "sea")) + end

    return [
        (PHONE_WORDINGS, "phone", phone),
        (PHONE_WORDINGS, "phone", local_phone),
        (NEUTRAL_WORDINGS, "phone", phone),
        (CARD_WORDINGS, "card", lambda: in_fours(card_digits())),
        (MAIL_WORDINGS, "email", mail),
        (MAIL_WORDINGS, "email", mail),
        (YEAR_WORDINGS, None, lambda: year() + rng.choice(("-", " - ", "/", " ")) + year()),
        (DATE_WORDINGS, None, date),
        (CODE_WORDINGS, None, code),
        (CODE_WORDINGS, None, phone),
        (COUNT_WORDINGS, None, lambda: rng.choice((block(7), block(9), f"{block(2)} {n(3)} {n(3)}", f"{block(4)}-{block(4)}", f"{block(3)}.{n(3)}.{n(3)}"))),
        (TABLE_WORDINGS, None, table),
        (TABLE_WORDINGS, None, lambda: f"{block(2)}.{n(4)} {block(2)}.{n(4)}"),
        (CARD_WORDINGS, None, no_card),
        (PLACE_WORDINGS, None, place),
    ]


def made_up_sentences(
    rng: random.Random, size: int, held_back: bool, luhn: Callable[[str], bool]
) -> Iterator[tuple[str, str | None, int, int]]:
    """``size`` sentences with the kind and place of their personal data, if any."""
    makers = _makers(rng, luhn)
    for _ in range(size):
        wordings, kind, make = rng.choice(makers)
        wording = rng.choice([w for i, w in enumerate(wordings) if (i % 3 == 2) == held_back])
        before = rng.choice(("", "", "So it goes. ", "Please note: ", "In 2019 we moved. ", "He said: "))
        made, at = make(), len(before) + wording.index("{}")
        yield before + wording.format(made) + rng.choice(("", ".", " and more", ", thanks")), kind, at, at + len(made)
