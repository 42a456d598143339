"""Reply to the last user message in each conversation, using that message's search options."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.text import strip_whitespace
from pitlake.models.interfaces import ChatModel
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.joins import join_lookup
from pitlake.plans.knowledge.answers import DEFAULT_OPTIONS, ask
from pitlake.plans.knowledge.retrieval import Retriever, has_valid_category
from pitlake.session import materialize
from pitlake.sources.tables import StoredTable

_REQUEST_COLUMNS = ("question", "category", *DEFAULT_OPTIONS)


def last_requests(messages: DataFrame) -> DataFrame:
    """Return the ``question`` and search options from the last non-blank user message per ``chat_id``.

    The message text is ``content``, falling back to ``content_parts`` joined by spaces. The ``outcome`` is
    ``no_question``, ``rejected`` (unknown category or ``top_k`` below 1), or ``answered``.
    """
    joined_parts = F.array_join(F.array_compact("content_parts")["text"], " ", "")
    options = {
        name: F.coalesce(name, F.lit(default))
        for name, default in DEFAULT_OPTIONS.items()
    }
    normalized = messages.withColumns(
        {"question": strip_whitespace(F.coalesce("content", joined_parts)), **options}
    )
    user_request = F.when(
        (F.col("role") == "user") & (F.col("question") != ""),
        F.struct("message_id", *_REQUEST_COLUMNS),
    )
    requests = (
        normalized.groupBy("chat_id")
        .agg(F.max(user_request).alias("last"))
        .select("chat_id", "last.*")
    )
    is_rejected = (F.col("top_k") < 1) | ~has_valid_category()
    outcome = (
        F.when(F.isnull("question"), "no_question")
        .when(is_rejected, "rejected")
        .otherwise("answered")
    )
    return requests.select("chat_id", outcome.alias("outcome"), *_REQUEST_COLUMNS)


def reply_to_conversations(
    messages: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    request_log: StoredTable,
    user: str,
    now: datetime,
) -> DataFrame:
    """Return ``(chat_id, outcome, question, chunk_ids, reply)``, with sources appended to each reply.

    Popular questions recur, so identical requests are deduplicated: each is searched, answered and logged once.
    """
    chats = materialize(last_requests(messages))
    distinct_requests = (
        chats.where("outcome = 'answered'").select(*_REQUEST_COLUMNS).distinct()
    )
    questions = materialize(
        distinct_requests.withColumn("question_id", F.monotonically_increasing_id())
    )
    answered = ask(questions, retriever, model, request_log, user, now)
    replies = answered.selectExpr(
        "question_id", "retrieved_chunk_ids AS chunk_ids", "display_text AS reply"
    )
    reply_lookup = materialize_join_side(questions.join(replies, "question_id"))
    return join_lookup(chats, reply_lookup, _REQUEST_COLUMNS, "left").select(
        "chat_id", "outcome", "question", "chunk_ids", "reply"
    )
