"""Default rules for scoring engagement with AI projects when no rule tables are provided."""

from forgepulse.rules.model import ScoringRules, Tier, TierLadder, Topic, Vocabulary

# Base score for each event type.
_WEIGHTS = {
    "ReleaseEvent": 30,
    "PullRequestReviewEvent": 25,
    "DeploymentEvent": 25,
    "PullRequestEvent": 20,
    "CheckRunEvent": 15,
    "PushEvent": 10,
    "WorkflowRunEvent": 10,
    "MemberEvent": 10,
    "IssuesEvent": 5,
    "IssueCommentEvent": 4,
    "ForkEvent": 2,
    "WatchEvent": 1,
}

# Each tier's score multiplier and the keywords that assign a repository to it.
_TIERS = (
    Tier(
        "ELITE",
        5.0,
        (
            "activation-patching",
            "cuda-mode",
            "deepseek-r1",
            "grpo",
            "logit-lens",
            "nnsight",
            "prm",
            "sae-lens",
            "sglang",
            "sparse-autoencoder",
            "transformer-lens",
            "triton-lang",
            "unsloth",
            "vllm",
        ),
    ),
    Tier(
        "AGENTIC",
        3.5,
        (
            "crewai",
            "dify",
            "dspy",
            "fastmcp",
            "inngest",
            "langflow",
            "langgraph",
            "mcp-server",
            "mem0",
            "model-context-protocol",
            "pydantic-ai",
        ),
    ),
    Tier(
        "BUILDER",
        2.0,
        (
            "ai-sdk",
            "axolotl",
            "deepeval",
            "huggingface",
            "langchain",
            "llama-factory",
            "llamaindex",
            "ragas",
            "trl",
            "vercel-ai",
        ),
    ),
    Tier(
        "VIBE/USER",
        1.5,
        (
            "aider",
            "bolt-new",
            "clawbot",
            "cursor",
            "lm-studio",
            "lmstudio",
            "ollama",
            "open-webui",
            "openclaw",
        ),
    ),
)

# Technology categories and the keywords that classify a repository as an AI project.
_TOPICS = (
    Topic(
        1,
        "Hugging Face ecosystem",
        (
            "accelerate",
            "datasets",
            "diffusers",
            "hf-mirror",
            "huggingface",
            "peft",
            "safetensors",
            "tokenizers",
            "transformers",
        ),
    ),
    Topic(
        2,
        "Agentic and orchestration",
        (
            "agent-ops",
            "agent-protocol",
            "agno",
            "autogen",
            "browser-use",
            "clawbot",
            "computer-use",
            "crewai",
            "dify",
            "dspy",
            "haystack",
            "inngest",
            "langchain",
            "langflow",
            "langgraph",
            "llamaindex",
            "mem0",
            "memgpt",
            "open-operator",
            "openclaw",
            "phidata",
            "pydantic-ai",
            "self-operating-computer",
            "smolagents",
            "taskweaver",
            "temporal-io",
        ),
    ),
    Topic(
        3,
        "AI coding agents",
        (
            "aider",
            "bolt-new",
            "claude-code",
            "coderabbit",
            "continue-dev",
            "cursor",
            "greptile",
            "idx-ai",
            "lovable",
            "opencodeinterpreter",
            "replit-ai",
            "tabby",
            "v0-dev",
            "windsurf",
        ),
    ),
    Topic(
        4,
        "Interpretability and alignment",
        (
            "activation-patching",
            "alignment-handbook",
            "deepseek-r1",
            "dpo-trainer",
            "grpo",
            "logit-lens",
            "math-verify",
            "nnsight",
            "prm",
            "reasoning-trace",
            "reward-model",
            "rlhf",
            "sae-lens",
            "sparse-autoencoder",
            "transformer-lens",
            "verifiers",
        ),
    ),
    Topic(
        5,
        "Synthetic data",
        (
            "data-juicer",
            "distilabel",
            "firecrawl",
            "gretel",
            "mostly-ai",
            "uniflow",
            "ydata",
        ),
    ),
    Topic(
        6,
        "Foundation labs and models",
        (
            "01-ai",
            "anthropic",
            "cohere",
            "deepseek",
            "google-gemini",
            "internlm",
            "meta-llama",
            "minicpm",
            "mistral",
            "phi-4",
            "togethercomputer",
            "xai-org",
            "yi-34b",
        ),
    ),
    Topic(
        7,
        "Qwen and Zhipu",
        (
            "chatglm",
            "codegeex",
            "cogvlm",
            "glm-5",
            "qwen-mt",
            "qwen-vl",
            "qwen3",
            "zai-org",
            "zhipu",
        ),
    ),
    Topic(
        8,
        "Training and fine-tuning",
        (
            "axolotl",
            "bitnet",
            "cuda-mode",
            "llama-factory",
            "max-engine",
            "modular-mojo",
            "qlora",
            "torchao",
            "torchtune",
            "triton-lang",
            "trl",
            "unsloth",
        ),
    ),
    Topic(
        9,
        "Architecture and optimization",
        (
            "autoawq",
            "bitblas",
            "exl2",
            "flash-attn",
            "gguf",
            "litellm",
            "mamba-ssm",
            "mlx-lm",
            "sglang",
            "speculative-decoding",
            "tensorrt-llm",
            "vllm",
        ),
    ),
    Topic(
        10,
        "Evaluation and observability",
        (
            "arize",
            "colpali",
            "deepeval",
            "evidently-ai",
            "inspect-ai",
            "langsmith",
            "lighteval",
            "lm-evaluation-harness",
            "phoenix",
            "promptfoo",
            "ragas",
            "truelens",
            "wandb",
        ),
    ),
    Topic(
        11,
        "Red-teaming and security",
        (
            "dioptra",
            "garak",
            "jailbreak-eval",
            "llm-security",
            "mindgard",
            "pyrit",
        ),
    ),
    Topic(
        12,
        "Local LLM ecosystem",
        (
            "ggerganov",
            "jan-ai",
            "koboldcpp",
            "llama.cpp",
            "lm-studio",
            "lmstudio",
            "ollama",
            "open-webui",
        ),
    ),
    Topic(
        13,
        "MCP and tool protocol",
        (
            "fastmcp",
            "mcp-server",
            "model-context-protocol",
        ),
    ),
    Topic(
        14,
        "Advanced RAG",
        (
            "colbert",
            "falkordb",
            "graphrag",
            "hipporag",
            "lightrag",
            "ragatouille",
        ),
    ),
    Topic(
        15,
        "Vector stores",
        (
            "chromadb",
            "faiss",
            "lancedb",
            "milvus",
            "pgvector",
            "pinecone",
            "qdrant",
            "weaviate",
        ),
    ),
    Topic(
        16,
        "Multimodal and generative media",
        (
            "comfyui",
            "f5-tts",
            "flux-ai",
            "invokeai",
            "kokoro",
            "ltx-video",
            "mochi",
            "stable-diffusion",
            "whisper",
        ),
    ),
    Topic(
        17,
        "MLOps and deployment",
        (
            "ai-sdk",
            "bentoml",
            "groq-api",
            "modal-labs",
            "replicate",
            "vercel-ai",
        ),
    ),
)

BUILTIN_RULES = ScoringRules(
    Vocabulary(_TOPICS, matcher="arrow"), TierLadder(_TIERS), _WEIGHTS
)
