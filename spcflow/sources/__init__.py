"""Message sources: schema, batch and streaming readers, message identity."""
