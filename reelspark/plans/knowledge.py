"""Queries that build the knowledge base and answer chat messages from it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs import knowledge as jobs
from reelspark.jobs.catalog import export_corpus, upsert_titles
from reelspark.operators.catalog import build_catalog, split_newest_delivery
from reelspark.operators.knowledge import (
    cells,
    chat,
    chunks,
    credits,
    encoders,
    entities,
    graph,
    retrieval,
    vectors,
)
from reelspark.operators.knowledge.language import get_configured_model
from reelspark.plans.inputs import Inputs
from reelspark.session import map_concurrently
from reelspark.sources.scratch import materialize
from reelspark.warehouse import Warehouse

# Dimension of the archived dense embeddings.
EMBEDDING_WIDTH = 64


def _create_warehouse_with_corpus(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    upsert_titles(warehouse, inputs.raw_catalog())
    export_corpus(warehouse)
    return warehouse


def _create_warehouse_with_chunks(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    jobs.index_chunks(warehouse, inputs.catalog())
    return warehouse


def _create_warehouse_with_chunks_and_graph(
    inputs: Inputs, encoder: encoders.Encoder | None = None
) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    jobs.ingest(warehouse, inputs.catalog(), encoder)
    return warehouse


def _answer_from_credits(
    inputs: Inputs, answer_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    catalog = inputs.catalog()
    questions = inputs.questions()
    sources = materialize(entities.entity_sources(catalog), "entity-sources")
    named_entities = materialize(
        entities.named_entities(retrieval.deduplicate_questions(questions), sources),
        "named",
    )
    return retrieval.map_results_to_requests(
        questions, answer_fn(named_entities, sources, catalog)
    )


def kb_documents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build one text document per title from the catalog's CSV export."""
    return chunks.build_catalog_documents(
        jobs.read_corpus(
            _create_warehouse_with_corpus(Inputs(spark, archive_dir)).corpus
        )
    )


def document_chunks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split the archived free-text documents into overlapping chunks."""
    return chunks.chunk_documents(
        Inputs(spark, archive_dir).feed("documents").read(), "text"
    )


def knowledge_base_ingestion(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest the exported catalog and return each indexed chunk with its text, metadata and embedding."""
    warehouse = _create_warehouse_with_corpus(Inputs(spark, archive_dir))
    jobs.ingest(
        warehouse,
        jobs.read_corpus(warehouse.corpus),
        encoders.get_configured_encoder(spark),
    )
    return jobs.stored_index(warehouse)


def knowledge_base_sync(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sync the latest catalog delivery to the knowledge base and return added, changed, relinked and removed chunks."""
    inputs = Inputs(spark, archive_dir)
    warehouse = Warehouse.temporary(spark)
    raw = inputs.raw_catalog()
    jobs.ingest(
        warehouse,
        build_catalog(
            map_concurrently(
                spark,
                lambda content_type: split_newest_delivery(raw[content_type])[0],
                raw,
            )
        ),
    )
    return jobs.sync(warehouse, inputs.catalog())


def kb_term_vectors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the non-zero weights of each stored chunk's hashed term-frequency vector."""
    return chunks.explode_term_vectors(
        _create_warehouse_with_chunks(Inputs(spark, archive_dir)).chunks.read()
    )


def kb_model_embeddings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Embed each chunk and chat question with the pretrained encoder, or a topic model if none is configured."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks(inputs)
    encoder = encoders.get_configured_encoder(spark)
    if encoder is None:
        jobs.index_meaning(warehouse)
        encoder = warehouse.semantic_index.load().encoder()
    return encoders.embed_chunks_and_questions(
        warehouse.chunks.read(), inputs.questions(), encoder
    )


def kb_entity_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the stored links from chunks to catalog titles, people and genres, with mention counts."""
    warehouse = Warehouse.temporary(spark)
    jobs.link_chunks(
        warehouse, materialize(Inputs(spark, archive_dir).catalog(), "corpus")
    )
    return warehouse.links.read()


def kb_model_entity_extraction(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link non-catalog entities using the language model, or a capitalization heuristic if none is configured."""
    return jobs.extend_graph(
        _create_warehouse_with_chunks_and_graph(Inputs(spark, archive_dir)),
        get_configured_model(spark),
    )


def kb_graph_components(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the connected components of documents linked by shared people."""
    documents = chunks.build_catalog_documents(Inputs(spark, archive_dir).catalog())
    return graph.document_components(documents, kb_entity_links(spark, archive_dir))


def kb_retrieve_chunks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Retrieve the five stored chunks most similar to each chat question."""
    inputs = Inputs(spark, archive_dir)
    questions = inputs.questions()
    return retrieval.map_results_to_requests(
        questions,
        retrieval.retrieve_chunks(
            questions, _create_warehouse_with_chunks(inputs).chunks.read()
        ),
    )


def kb_retrieve_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Retrieve the approximate top five chunks per chat question from stored per-bucket champion lists."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks(inputs)
    questions = inputs.questions()
    warehouse.champions.replace(
        retrieval.build_champion_index(warehouse.chunks.read(), questions)
    )
    return retrieval.map_results_to_requests(
        questions, retrieval.retrieve_champions(questions, warehouse.champions.read())
    )


def kb_expand_by_entity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the five additional chunks that share the most people with each chat question's retrieved chunks."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks_and_graph(inputs)
    questions = inputs.questions()
    hits = retrieval.retrieve_chunks(questions, warehouse.chunks.read())
    return retrieval.map_results_to_requests(
        questions, graph.expand_by_people(hits, warehouse.links.read())
    )


def kb_multi_hop_expansion(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 50 chunks nearest to each chat question's top-ranked chunk by hop count."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks_and_graph(inputs)
    questions = inputs.questions()
    top_hits = retrieval.retrieve_chunks(questions, warehouse.chunks.read(), k=1)
    return retrieval.map_results_to_requests(
        questions, graph.nearest_by_hops(top_hits, warehouse.links.read())
    )


def chat_context(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the status, ranked context and sources for each chat request."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks_and_graph(inputs)
    chat_requests = retrieval.parse_chat_requests(inputs.requests("chat"))
    return chat.chat_context(chat_requests, jobs.stored_knowledge(warehouse))


def chat_answers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Answer each valid chat message with the language model, or with catalog excerpts if none is configured."""
    inputs = Inputs(spark, archive_dir)
    encoder = encoders.get_configured_encoder(spark)
    knowledge_base = jobs.stored_knowledge(
        _create_warehouse_with_chunks_and_graph(inputs, encoder), encoder
    )
    return chat.chat_answers(
        inputs.questions(),
        inputs.catalog(),
        knowledge_base,
        get_configured_model(spark),
    )


def chat_semantic_retrieval(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Retrieve five source chunks per chat question from a semantic index prebuilt independently of the questions."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _create_warehouse_with_chunks_and_graph(inputs)
    questions = inputs.questions()
    jobs.index_meaning(warehouse)
    hits = jobs.semantic_sources(warehouse, questions)
    jobs.assess_semantic_sources(warehouse, questions, hits)
    return retrieval.map_results_to_requests(questions, hits)


def chat_people_titles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the titles of each person named in a chat question, flagging those that credit all of them jointly."""
    return _answer_from_credits(Inputs(spark, archive_dir), credits.people_titles)


def chat_title_suggestions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Suggest ten other titles per chat question based on the titles, people and genres it mentions."""
    return _answer_from_credits(Inputs(spark, archive_dir), credits.title_suggestions)


def chat_reply_assembly(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reassemble each chat question's streamed reply from its fragments."""
    inputs = Inputs(spark, archive_dir)
    return chat.assemble_replies(inputs.questions(), inputs.table("reply_fragments"))


def vector_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each valid dense vector, excluding self-matches."""
    valid_vectors = vectors.filter_valid_vectors(
        Inputs(spark, archive_dir).table("embeddings"), EMBEDDING_WIDTH
    )
    return vectors.find_nearest_vectors(valid_vectors, valid_vectors)


def vector_search_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors of each valid dense vector using a stored cell index."""
    valid_vectors = vectors.filter_valid_vectors(
        Inputs(spark, archive_dir).table("embeddings"), EMBEDDING_WIDTH
    )
    index_store = Warehouse.temporary(spark).vector_index
    index_store.save(cells.build_cell_index(valid_vectors))
    return cells.search_cell_index(valid_vectors, index_store.load())
