"""Pagination and retry tests using recorded responses and a fake client. All response bodies and URLs are synthetic."""

from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from starload.sources import http_client
from starload.sources.customer_pages import (
    extract_customer_records,
    summarize_listings,
    scan_customers,
    resolve_pagination,
)
from starload.sources.customer_service import customer_listings, fetch_listings
from starload.sources.http_client import PageClient, Response
from starload.warehouse.folder import VersionedFolder
from tests.support.results import (
    collect_findings,
    collect_single_row,
    collect_tuples,
    values,
)
from tests.support.rows import make_page_body, table
from tests.support.service import ScriptedClient

NORTH = "https://north.example"
SOUTH = "https://south.example"


def page(page_number, *ids, of=1):
    return {
        "page": page_number,
        "corps": make_page_body(
            *({"id": customer_id, "nom": "A"} for customer_id in ids), total_pages=of
        ),
    }


def status(status_code, page_number=1, retry_after=None):
    return {"page": page_number, "statut_http": status_code, "retry_after": retry_after}


def make_api_responses_df(*listings):
    return table(
        "api_reponses",
        *(
            {**row, "collecte_id": listing_id}
            for listing_id, responses in enumerate(listings)
            for row in responses
        ),
    )


def url(base_url, page_number):
    return f"{base_url}/clients?page={page_number}&size=50"


def make_success_responses(*ids, of=1):
    return [Response(200, None, page(0, *ids, of=of)["corps"])]


class TestRecordedResponses:
    def test_summarizes_listing_outcomes(self):
        cases = [
            ([page(1, 1, 2)], ("complete", 1, 2, 1)),
            ([{"corps": "{}"}], ("complete", 1, 0, 1)),
            (
                [page(1, of=2), page(2, 1, of=2), page(3, 9, of=3)],
                ("complete", 2, 1, 2),
            ),
            (
                [page(1, 1, of=2), page(2, 2, of=3), page(3, 3, of=0)],
                ("complete", 3, 3, 3),
            ),
            (
                [*[status(429)] * 3, status(204), page(1, 1), page(1, 2, 3)],
                ("complete", 1, 1, 5),
            ),
            ([*[status(429)] * 5, page(1, 1)], ("exhausted", 0, 0, 5)),
            (
                [page(1, 1, of=2), status(503, 2), page(2, 2, of=2)],
                ("http_error", 1, 1, 2),
            ),
            ([page(1, 1, of=3), page(3, 3, of=3)], ("missing", 1, 1, 1)),
            ([status(429)], ("missing", 0, 0, 1)),
            ([page(0, 1), page(2, 1)], ("missing", 0, 0, 0)),
        ]
        summary_df = summarize_listings(
            resolve_pagination(
                make_api_responses_df(*(responses for responses, _ in cases))
            )
        )
        outcomes = collect_tuples(
            summary_df, "collecte_id", "outcome", "pages_read", "items_read", "requests"
        )
        assert outcomes == [
            (index, *outcome) for index, (_, outcome) in enumerate(cases)
        ]

    def test_reports_malformed_responses_as_bad_body(self):
        non_object_bodies = [
            None,
            "",
            "null",
            "7",
            '"a"',
            "[]",
            "[{}]",
            '{"items": [',
            "{} {}",
            "{},{}",
            "{}]",
            "{'a': 1}",
        ]
        invalid_items = [
            f'{{"items": {items}}}'
            for items in ("null", "{}", '""', "[1]", "[null]", '[""]', "[[]]")
        ]
        invalid_totals = [
            f'{{"total_pages": {total}}}'
            for total in ("null", "1.5", '"1"', '""', "true", "[1]")
        ]
        json_injections = [
            '{"items":[{"id":2,"nom":"B"}]}],"closed":true} junk',
            '{}],"x":[1',
            '{}],"bodies":[{}',
            "{},{}]}",
        ]
        bodies = non_object_bodies + json_injections + invalid_items + invalid_totals
        summary_df = summarize_listings(
            resolve_pagination(
                make_api_responses_df(*([{"corps": body}] for body in bodies))
            )
        )
        outcomes = {
            bodies[index]: outcome
            for index, outcome in collect_tuples(summary_df, "collecte_id", "outcome")
        }
        assert outcomes == dict.fromkeys(bodies, "bad_body")

    def test_sums_waits_and_defaults_invalid_retry_after_to_two_seconds(self):
        throttled_responses = [
            status(429, retry_after=header)
            for header in ("30", None, "1.5", "0", "9" * 10, "500")
        ]
        summary = collect_single_row(
            summarize_listings(
                resolve_pagination(make_api_responses_df(throttled_responses))
            )
        )
        assert (summary["throttled"], summary["wait_seconds"]) == (5, 36)

    def test_extracts_only_complete_listings_and_logs_failures(self, caplog):
        responses_df = make_api_responses_df(
            [page(1, 5, 5, of=2), page(2, 6, of=2)], [page(1, 7, of=2), status(500, 2)]
        )
        records = collect_tuples(
            scan_customers(responses_df), "collecte_id", "page", "position", "client_id"
        )
        assert records == [(0, 1, 1, 5), (0, 1, 2, 5), (0, 2, 1, 6)]
        assert "1 listing(s) failed, listed in" in caplog.text

    def test_reports_all_failed_listings_without_truncation(self):
        _, failures = extract_customer_records(
            make_api_responses_df(*[[status(503)]] * 300, [page(1, 1)])
        )
        assert (failures.count, collect_findings(failures)) == (
            300,
            [(index, 1, "http_error") for index in range(300)],
        )

    def test_total_pages_beyond_64_bits_is_treated_as_integer(self):
        listings = (
            [{"corps": f'{{"total_pages": {total}}}'}]
            for total in (2**64, 10**50, -(10**50), f"{2**64}.0")
        )
        outcomes = collect_tuples(
            summarize_listings(resolve_pagination(make_api_responses_df(*listings))),
            "collecte_id",
            "outcome",
        )
        assert outcomes == list(
            enumerate(["missing", "missing", "complete", "bad_body"])
        )

    def test_preserves_numbers_in_nested_json(self):
        body = '{"items": [{"id": 9007199254740993.0, "adresse": {"code_postal":75001.0}}]}'
        customers_df = scan_customers(make_api_responses_df([{"corps": body}]))
        assert collect_tuples(customers_df, "client_id", "adresse") == [
            (2**53 + 1, '{"code_postal":75001.0}')
        ]

    def test_preserves_json_representation_of_fields(self):
        items = (
            '{"id": 9007199254740993.0, "nom": true, "code_postal": 1000, "ville": 1.50, "notes": {"id": 1}},'
            '{"id": " 8 ", "nom": "\\"id\\": 1.5", "code_postal": null, "ville": [1]}, {"id": false}'
        )
        customers_df = scan_customers(
            make_api_responses_df([{"corps": f'{{"items": [{items}]}}'}])
        )
        assert collect_tuples(
            customers_df, "position", "client_id", "nom", "code_postal", "ville"
        ) == [
            (1, 2**53 + 1, "true", "1000", "1.50"),
            (2, 8, '"id": 1.5', None, "[1]"),
            (3, None, None, None, None),
        ]


class TestOnePage:
    def statuses(self, *responses, **options):
        client = ScriptedClient(script={url(NORTH, 1): list(responses)}, **options)
        return [
            response.status for response in client.request_page(f"{NORTH}/clients", 1)
        ], client.waits

    def test_retries_throttled_request_respecting_retry_after(self):
        responses = (
            Response(429, "7"),
            Response(429, "soon"),
            Response(204),
            Response(200),
        )
        assert self.statuses(*responses, connections=1) == (
            [429, 429, 204, 200],
            [0.25, 7, 0.25, 2, 0.25, 0.25],
        )

    def test_stops_retrying_after_max_attempts(self):
        assert self.statuses(Response(429, "0"), max_attempts=3)[0] == [429] * 3

    def test_does_not_retry_server_error(self):
        assert self.statuses(Response(500), Response(200))[0] == [500]

    def test_parallel_connections_share_one_rate_limit(self):
        assert self.statuses(Response(200), connections=8)[1] == [2.0]

    def test_converts_urlopen_results_and_http_errors_to_responses(self, monkeypatch):
        def fake_urlopen(request_url, timeout):
            assert timeout == 10
            if request_url == NORTH:
                return addinfourl(BytesIO("é".encode()), {}, request_url, 200)
            raise HTTPError(
                request_url, 429, "slow down", {"Retry-After": "3"}, BytesIO(b"")
            )

        monkeypatch.setattr(http_client, "urlopen", fake_urlopen)
        assert PageClient().get(NORTH) == (200, None, "é")
        assert PageClient().get(SOUTH) == (429, "3", "")


class TestFetching:
    @pytest.fixture
    def archive(self, spark, tmp_path):
        return VersionedFolder(spark, str(tmp_path))

    def test_fetches_and_archives_each_page_once(self, spark, archive):
        script = {
            url(NORTH, 1): [Response(429, "0"), *make_success_responses(1, 2, of=2)],
            url(NORTH, 2): make_success_responses(of=3),
            url(NORTH, 3): make_success_responses(3, of=3),
            url(SOUTH, 1): make_success_responses(4),
        }
        responses_df = fetch_listings(
            customer_listings(spark, NORTH, SOUTH),
            archive,
            ScriptedClient(script=script),
        )
        requests = collect_tuples(archive.read(), "collecte_id", "page", "statut_http")
        assert requests == [
            (1, 1, 200),
            (1, 1, 429),
            (1, 2, 200),
            (1, 3, 200),
            (2, 1, 200),
        ]
        assert values(scan_customers(responses_df), "client_id") == [1, 2, 3, 4]

    @pytest.mark.parametrize("failing", [2, 6])
    def test_stops_pagination_after_failed_page(self, spark, archive, failing):
        script = {
            url(NORTH, page_number): make_success_responses(page_number, of=10**15)
            for page_number in range(1, 20)
        }
        client = ScriptedClient(
            script=script | {url(NORTH, failing): [Response(503)]}, connections=1
        )
        responses_df = fetch_listings(customer_listings(spark, NORTH), archive, client)
        assert values(responses_df, "page") == list(range(1, failing + 1))
