"""Tests for stemmed and substring phrase search."""

from decimal import Decimal

from backshop.catalog import substrings
from backshop.catalog.jobs import (
    catalog_search,
    index_catalog,
    search_box_pages,
    stemmed_phrase_search,
)
from backshop.catalog.text_index import TextIndex, terms
from backshop.plans.session import BROADCAST_ROWS_KEY
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from tests.support import (
    LARGE_DATA_CONF,
    add_rows,
    assert_same_rows,
    frame,
    collect_rows,
    session_with,
)


def test_inflections_share_stem_distinct_from_other_words(spark):
    word_groups = [
        "kettle Kettles",
        "battery batteries",
        "box boxes",
        "press presses pressed pressing",
        "spin spins spinning",
        "wipe wiped wiping",
        "use uses used",
        "ring rings",
        "bed beds",
        "win wins winning",
        "wine wines",
        "tap taps tapped",
        "tape tapes taped taping",
        "pin pins pinned",
        "pine pines",
        "kit kits",
        "kite kites",
        "plan plans planned planning",
        "plane planes",
        "size sizes sized",
        "add adds added",
        "charge charges charging",
        "cafe CAFÉ cafés",
        "чайник чайники чайником",
        "лёгкий ЛЕГКАЯ",
    ]
    stems = collect_rows(
        frame(spark, [(group,) for group in word_groups], "text string"), terms("text")
    )
    assert [len(set(group)) for (group,) in stems] == [1] * len(word_groups)
    assert len({group[0] for (group,) in stems}) == len(word_groups)


def test_phrases_match_whole_words_in_order_within_one_field(spark, tmp_path):
    products = [
        {
            "product_id": "p1",
            "name": "Café Presses",
            "description": "A press for the cafe. Cafe press!",
            "visible": True,
        },
        {"product_id": "p2", "name": "Cafe", "description": "Press here"},
        {"product_id": "p3", "name": "Espresso", "visible": True},
        {"product_id": "p4"},
    ]
    phrases = [
        "cafe press",
        "cafe press",
        "PRESSING",
        "presses in a café",
        "pres",
        "the",
        " ",
        None,
        ".*",
    ]
    calls = [
        {"op": "search_products", "seq": seq, "phrase": phrase}
        for seq, phrase in enumerate(phrases)
    ]
    results = stemmed_phrase_search(
        spark, add_rows(tmp_path, products=products, service_calls=calls)
    )
    pages = [ids for _, ids in sorted(collect_rows(results, "seq", "product_ids"))]
    assert pages == ["p1", "p1", "p1", "p1", "", "", "p1,p3", "p1,p3", ""]


def test_stemmed_search_applies_filters_and_pagination(spark, tmp_path):
    kettle = {"name": "Steel kettles", "category": "Kitchen", "visible": True}
    products = [kettle | {"product_id": f"p{i}", "price": Decimal(i)} for i in range(6)]
    products[1]["visible"], products[2]["category"], products[3]["name"] = (
        False,
        "Garden",
        "Steel pot",
    )
    cases = [
        ({}, 4, "p0,p2,p4,p5"),
        ({"caller_roles": ["ROLE_ADMIN"]}, 5, "p0,p1,p2,p4,p5"),
        ({"category": "Kitchen", "min_price": Decimal(1)}, 2, "p4,p5"),
        ({"page": 1, "page_size": 3}, 4, "p5"),
    ]
    searches = [
        {"search_id": i, "phrase": "the kettle"} | params
        for i, (params, _, _) in enumerate(cases)
    ]
    results = search_box_pages(
        spark, add_rows(tmp_path, products=products, text_searches=searches)
    )
    assert collect_rows(
        results.orderBy("search_id"), "total_elements", "product_ids"
    ) == [case[1:] for case in cases]


def test_index_lookup_matches_brute_force_search(spark, data_dir, tmp_path):
    inputs = Inputs(spark, data_dir / "sf0.01")
    products = inputs.table("products")
    phrases = inputs.table("text_searches").select("phrase").dropna().distinct()
    tokenized_phrases = collect_rows(phrases, "phrase", terms("phrase"))
    expected = []
    for product_id, *fields in collect_rows(
        products, "product_id", terms("name"), terms("description")
    ):
        for phrase, tokens in tokenized_phrases:
            if tokens and any(
                field[pos : pos + len(tokens)] == tokens
                for field in fields
                for pos in range(len(field))
            ):
                expected.append((phrase, product_id))
    TextIndex.build(products, Output(spark, tmp_path))
    assert expected
    for session in (
        spark,
        session_with(spark, LARGE_DATA_CONF | {BROADCAST_ROWS_KEY: "0"}),
    ):
        queries = (
            Inputs(session, data_dir / "sf0.01")
            .table("text_searches")
            .select("phrase")
            .dropna()
            .distinct()
        )
        matches = TextIndex.read(Output(session, tmp_path)).find(queries)
        assert_same_rows(collect_rows(matches, "phrase", "product_id"), expected)


def test_stored_index_search_needs_no_product_text_or_shuffle(spark, tmp_path, capsys):
    kettle = {
        "product_id": "p",
        "name": "Steel kettles",
        "description": "A kettle of steel",
        "visible": True,
    }
    term_stats = index_catalog(
        spark, add_rows(tmp_path / "old", products=[kettle]), tmp_path / "index"
    )
    assert sorted(collect_rows(term_stats)) == [("kettl", 1, 2), ("steel", 1, 2)]

    searches = [{"search_id": 1, "phrase": "kettles in steel"}]
    no_text_dir = add_rows(
        tmp_path / "new",
        products=[{"product_id": "p", "visible": True}],
        text_searches=searches,
    )
    assert collect_rows(
        search_box_pages(spark, no_text_dir, tmp_path / "index"), "product_ids"
    ) == [("p",)]

    TextIndex.read(Output(spark, tmp_path / "index")).find(
        frame(spark, [("kettle",)], "phrase string")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    )
