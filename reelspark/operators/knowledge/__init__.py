"""Operators for the chat knowledge base: documents, chunks, embeddings, the entity graph, retrieval and answers."""
