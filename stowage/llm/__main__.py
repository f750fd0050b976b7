from stowage import llm
from stowage.cli import main

if __name__ == "__main__":
    main(package=llm)
