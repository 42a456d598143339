"""Knowledge base for a question-answering assistant: articles, chunks, retrieval, answers and evaluation."""
