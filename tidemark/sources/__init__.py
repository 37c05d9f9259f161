"""Sources and sinks: landed feed tables, payload decoders and file formats."""
