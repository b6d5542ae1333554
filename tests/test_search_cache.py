import os

from strata.plans import search as plans
from strata.session import fresh_path
from strata.sources.search_cache import SearchResultCache
from strata.sources.stages import fingerprint
from strata.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.orderBy("position").collect()]


def test_cache_laws(spark, sf001):
    songs, artists = read_table(spark, sf001, "songs"), read_table(spark, sf001, "artists")
    index = plans.build_search_index(spark, songs, fresh_path(spark, "index"), "v1")
    cache = SearchResultCache(spark, fresh_path(spark, "cache"))
    query = "the love night"
    # Served pages equal uncached pages, and concatenate to the whole ranking.
    pages, page = [], 1
    while True:
        cached = plans.answer_request(spark, index, songs, artists, query, "or", page, cache=cache)
        plain = plans.answer_request(spark, index, songs, artists, query, "or", page)
        assert _rows(cached.rows) == _rows(plain.rows)
        assert cached.bounds == plain.bounds
        if not cached.rows.count():
            break
        pages += _rows(cached.rows)
        page += 1
    assert [r[0] for r in pages] == list(range(1, len(pages) + 1))
    assert len(pages) == pages[0][-1]
    assert cache.misses == 1 and cache.hits_served >= page - 1
    # A page of a saved ranking is read by position.
    plan = plans.answer_request(spark, index, songs, artists, query, "or", 2, cache=cache).rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row)" in plan or "GreaterThanOrEqual(row" in plan
    assert not any(node in plan for node in ("Sort", "Exchange", "Aggregate", "Window", "TakeOrdered"))
    # Another order, case or repeat of the same terms is the same key.
    same = SearchResultCache.key("v1", "OR", ["night", "the", "love", "love"])
    assert same == SearchResultCache.key("v1", "or", ["the", "love", "night"])
    plans.answer_request(spark, index, songs, artists, "NIGHT, the love love", "Or", 1, cache=cache)
    assert cache.misses == 1
    # AND is another key; other modes than AND mean OR.
    assert SearchResultCache.key("v1", "and", ["the"]) != SearchResultCache.key("v1", "or", ["the"])
    assert SearchResultCache.key("v1", "xor", ["the"]) == SearchResultCache.key("v1", "or", ["the"])


def test_rebuilt_index_is_never_served_from_old_entries(spark, sf001):
    songs, artists = read_table(spark, sf001, "songs"), read_table(spark, sf001, "artists")
    root = fresh_path(spark, "cache")
    # A folder the cache did not create lives beside its entries and must survive.
    foreign = os.path.join(root, "not-mine")
    os.makedirs(foreign)
    cache = SearchResultCache(spark, root)
    old = plans.build_search_index(spark, songs, fresh_path(spark, "index"), "v1")
    plans.answer_request(spark, old, songs, artists, "love", "or", 1, cache=cache)
    old_entry = cache.store.base("ranking", SearchResultCache.key("v1", "or", ["love"]))
    assert os.path.isdir(old_entry)
    fewer = songs.where("song_id % 2 = 0")
    new = plans.build_search_index(spark, fewer, fresh_path(spark, "index"), fingerprint("v2"))
    served = plans.answer_request(spark, new, fewer, artists, "love", "or", 1, cache=cache)
    fresh = plans.answer_request(spark, new, fewer, artists, "love", "or", 1)
    assert _rows(served.rows) == _rows(fresh.rows)
    assert not os.path.isdir(old_entry)
    assert os.path.isdir(foreign)
