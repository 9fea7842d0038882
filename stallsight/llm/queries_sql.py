"""DuckDB reference queries for the corpus operators expressible in SQL, without hashing, sketches or blocking."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
with recursive
lowered as (select doc_id, {_LOWERCASE_TEXT_SQL} as text from documents),
split as (select doc_id, {_WORDS_SQL} as words from lowered),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[at_word:at_word + 2], ' ') for at_word in range(1, greatest(len(words) - 1, 2))])
            as shingle
    from split where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by all),
overlap as (
    select one.doc_id as one_id, other.doc_id as other_id, count(*) as shared
    from shingles one join shingles other using (shingle) where one.doc_id <> other.doc_id group by all
),
links as (
    select one_id, other_id
    from overlap join sizes one on one.doc_id = one_id join sizes other on other.doc_id = other_id
    where 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reachable as (
    select doc_id, doc_id as reached from documents
    union
    select doc_id, other_id from reachable join links on reached = one_id
)
select doc_id, n_shingles, min(reached) as component_id, min(reached) = doc_id as kept
from sizes join reachable using (doc_id) group by doc_id, n_shingles
"""

SUBSTRING_DEDUP_SQL = f"""
with split as (select doc_id, {_WORDS_SQL} as words from documents),
placed as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from split),
windows as (
    select doc_id, unnest(range(len(words) - 49)) as place,
        unnest([array_to_string(words[at_word:at_word + 49], ' ') for at_word in range(1, len(words) - 48)]) as passage
    from split
),
repeats as (
    select doc_id, place, true as repeated from windows qualify doc_id > min(doc_id) over (partition by passage)
),
marked as (
    select doc_id, word, place,
        count(repeated) over (partition by doc_id order by place rows between 49 preceding and current row) > 0 as gone
    from placed left join repeats using (doc_id, place)
)
select doc_id, count(word) as n_words, count(word) filter (gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256
from documents left join marked using (doc_id) group by doc_id
"""

FILTER_STEPS_SQL = f"""
with recursive
split as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as body, {_WORDS_SQL} as words from documents
),
judged as (
    select part,
        concat(
            case when len(words) < 200 then 'A' end,
            case when 100 * len(list_distinct(words)) < 50 * len(words) then 'B' end,
            case when 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) then 'C' end,
            case when regexp_matches(body, '[#$%&*|]') then 'D' end,
            case when doc_id > min(doc_id) over (partition by body) then 'E' end
        ) as failed,
        exists (from labels where labels.doc_id = split.doc_id and quality = 1) as good,
        exists (from labels where labels.doc_id = split.doc_id and toxic = 1) as is_toxic
    from split
),
letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as letter),
arranged as (
    select letter as filter_order from letters
    union all
    select filter_order || letter from arranged join letters on not contains(filter_order, letter)
),
outcomes as (
    select *, contains(failed, filter_order[step]) as fails,
        coalesce(list_position([contains(failed, filter_order[place]) for place in range(1, 6)], true), 6) as gone_at
    from (select *, count(*) as docs from judged group by all), arranged, range(1, 6) steps(step)
    where length(filter_order) = 5
),
counted as (
    select part, filter_order, step::integer as step,
        sum(docs * (gone_at > step)::int)::bigint as kept,
        sum(docs * (gone_at = step)::int)::bigint as removed,
        sum(docs * (fails and gone_at < step)::int)::bigint as redundant,
        sum(docs * (fails and length(failed) = 1)::int)::bigint as unique_fails,
        sum(docs * (good and gone_at = step)::int)::bigint as good_lost,
        sum(docs * (is_toxic and gone_at = step)::int)::bigint as toxic_lost
    from outcomes group by part, filter_order, step
)
select *, (sum(removed) over (partition by part, filter_order[step]))::bigint as shapley, filter_order[step] as "filter"
from counted
"""


def build_hard_negatives_sql(table: str) -> str:
    """Build a brute-force hard negative query over a table of labelled vectors, with every 100th id as an anchor."""
    return f"""
    with vectors as (
        select vec_id, label, [floor(256 * value::double) for value in embedding] as vector from {table}
        where label is not null and len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
    ),
    scored as (
        select anchor.vec_id as anchor_id, other.vec_id, anchor.label = other.label as alike,
            list_dot_product(anchor.vector, other.vector)::bigint as score
        from vectors anchor join vectors other on anchor.vec_id <> other.vec_id where anchor.vec_id % 100 = 0
    ),
    positives as (
        select anchor_id, vec_id as positive_id, score as positive_score from scored where alike
        qualify row_number() over (partition by anchor_id order by score desc, vec_id) <= 5
    )
    select anchor_id, positive_id,
        (row_number() over (partition by anchor_id, positive_id order by score desc, vec_id))::integer as rank,
        vec_id as negative_id, positive_score, score as negative_score
    from positives join scored using (anchor_id)
    where not alike and 100 * score between 80 * positive_score and 100 * positive_score
    qualify rank <= 5
    """


HARD_NEGATIVES_SQL = build_hard_negatives_sql("embeddings")
