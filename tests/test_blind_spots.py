"""End-to-end tests of hunting jobs for threats the scoring rules miss. Domains are synthetic."""

from datetime import timedelta

import pytest

from mimicwatch.plans import hunting
from tests.support.tables import START, make_message, collect_rows, write_tables

DAY = 86_400


@pytest.fixture
def run(spark, watchlist, tmp_path):
    def run_job(job, **tables):
        return job(
            spark,
            write_tables(
                tmp_path, brands=collect_rows(watchlist.brands), **tables
            ).path,
        )

    return run_job


def to_punycode(domain):
    labels = domain.split(".")
    return ".".join(
        s if s.isascii() else f"xn--{s.encode('punycode').decode()}" for s in labels
    )


def test_unicode_lookalikes_are_normalized_excluding_alerted_and_brand_owned_domains(
    run,
):
    # Covers Cyrillic, phonetic, small-capital, mathematical, invisible and accented characters.
    lookalikes = {
        to_punycode("pаypal.com"): "paypal.com",
        to_punycode("héllоbank-login.test"): "hellobank-login.test",
        "login.pауpàl.test": "login.paypal.test",
        "pɑypɑl.com": "paypal.com",
        to_punycode("pɑypɑl.com"): "paypal.com",
        "ᴘᴀʏpał.net": "paypal.net",
        "𝐩𝐚𝐲​pal.org": "paypal.org",
        to_punycode("₧ypal.io"): "paypal.io",
    }
    excluded = [
        "login.paypàl.test",
        "login.pауpàl.paypal.com",
        "login.pауpàl.paypal.com.",
        to_punycode("café.test"),
        "xn--é.test",
        "xn--ib9b.test",
    ]
    result_df = run(
        hunting.unicode_lookalikes,
        cert_messages=[make_message("a", *list(lookalikes)[:4], *excluded, None)],
        idn_messages=[make_message("b", *list(lookalikes)[3:])],
        confusable_letters=[("₧", "pa")],
    )
    assert sorted((row.domain, row.read_as) for row in result_df.collect()) == sorted(
        lookalikes.items()
    )


def test_suffix_lookalikes_require_valid_two_label_suffix(run):
    lookalikes = {
        "paypall.co.uk": "paypall.uk",
        "paypall.or.jp": "paypall.jp",
        "paypall.me.uk": "paypall.uk",
        "www.paypall.asso.fr.": "www.paypall.fr",
    }
    excluded = [
        "paypal.com.",
        "www.paypal.com.",
        "paypall.net.com",
        "paypal-login.co.uk",
        "plain.co.uk",
        "co.uk",
    ]
    result_df = run(
        hunting.suffix_lookalikes,
        cert_messages=[make_message("a", *lookalikes, *excluded, None)] * 2,
    )
    assert sorted((row.domain, row.read_as) for row in result_df.collect()) == sorted(
        lookalikes.items()
    )


def test_flags_new_issuer_unless_domain_changes_issuers_frequently(run):
    stable_issuer_messages = [
        make_message(
            f"usual{n}",
            f"h{n}.paypal.com",
            second=n,
            issuer="Test CA" + " " * (n // 12),
        )
        for n in range(14)
    ]
    rotating_issuer_messages = [
        make_message(str(n), "paypal.fr", second=n, issuer=f"CA {n // 3}")
        for n in range(30)
    ]
    new_issuer_messages = [
        make_message(
            "rogue", "www.paypal.com", "paypal.com", second=DAY, issuer="Rogue CA"
        ),
        make_message(
            "accepted by now", "paypal.com", second=8 * DAY, issuer="Rogue CA"
        ),
        make_message("undated", "paypal.com", seen=None, issuer="Third CA"),
    ]
    assert collect_rows(
        run(
            hunting.unexpected_issuers,
            cert_messages=(
                stable_issuer_messages + rotating_issuer_messages + new_issuer_messages
            )
            * 2,
        )
    ) == [
        {
            "legit_domain": "paypal.com",
            "issuer": "Rogue CA",
            "cert_sha256": "rogue",
            "seen_at": START + timedelta(days=1),
            "earlier_certificates": 14,
            "earlier_issuers": 1,
        }
    ]
