"""Individual load steps exposed as standalone jobs, for inspecting each step's output on a full dataset."""
