"""Domain-agnostic table maintenance: loading, editing, publishing, file layout, profiling and volumes."""
