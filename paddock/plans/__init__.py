"""Jobs over a lake folder and the pipelines that write its tables."""
